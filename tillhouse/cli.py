"""The command line: one subcommand per job. The exit status is 1 if a check blocks, and 2 if the request is wrong."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.times import GRAINS
from tillhouse.governance.documentation import document_warehouse
from tillhouse.governance.erasure import find_deleted_users, erase_customers
from tillhouse.governance.schedule import run_scheduled_pipeline
from tillhouse.history.products import price_history
from tillhouse.history.snapshots import PRODUCTS, USERS, run_snapshots
from tillhouse.learning import jobs
from tillhouse.metrics import Between, accumulate, query_metrics
from tillhouse.metrics.definitions import METRICS
from tillhouse.metrics.dimensions import get_dimension_names
from tillhouse.plans.audit import (
    profile_columns,
    get_current_versions,
    drift,
    build_table_inventory,
)
from tillhouse.plans.build import build
from tillhouse.plans.loads import follow_loads
from tillhouse.plans.tables import LAYER_SCHEMAS, get_stored_tables
from tillhouse.quality.audits import build_personal_data_report
from tillhouse.quality.checks import SEVERITIES
from tillhouse.quality.freshness import (
    FRESHNESS_ERROR_AFTER_HOURS,
    FRESHNESS_WARN_AFTER_HOURS,
    check_source_freshness,
)
from tillhouse.quality.quarantine import build_with_quarantine
from tillhouse.quality.release import run_gated_build
from tillhouse.quality.suite import check_warehouse, find_check
from tillhouse.reports import REPORTS, run_report
from tillhouse.session import create_session
from tillhouse.settings import ACTIVE_CUSTOMER_DAYS, Run
from tillhouse.sources import Sources, SourceSchemaError
from tillhouse.storage import TableNotStoredError, Warehouse
from tillhouse.storage.scratch import Scratch
from tillhouse.streaming import items, orders, sales
from tillhouse.streaming.batches import Pace

STREAMS = {
    "order-items": lambda job, pace: items.start_staged_items(
        job.sources, job.warehouse, pace
    ),
    "load-monitor": lambda job, pace: items.start_load_monitor(
        job.sources, job.warehouse, pace
    ),
    "daily-revenue": lambda job, pace: sales.start_daily_revenue(
        job.sources, job.warehouse, pace
    ),
    "customer-value": lambda job, pace: sales.start_customer_value(
        job.sources, job.warehouse, job.run, pace
    ),
    "order-history": lambda job, pace: orders.start_order_history(
        job.sources, job.warehouse, pace
    ),
    "order-completeness": lambda job, pace: orders.start_order_completeness(
        job.sources, job.warehouse, pace
    ),
}

ML_JOBS = {
    "return-risk": jobs.predict_returns,
    "lapse-risk": jobs.predict_lapses,
    "value-segments": jobs.segment_customers,
    "offers": jobs.recommend_products,
    "revenue-forecast": jobs.forecast_revenue,
}


class Job:
    """One call of the command line. Each subcommand is a method; one that can block returns whether it passed."""

    def __init__(self, options: argparse.Namespace):
        self.options = options
        self.run = Run(
            options.run_at,
            options.loaded_through,
            options.active_days,
            options.lookback_days,
        )

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or create_session()

    @cached_property
    def sources(self) -> Sources | None:
        return self.options.source and Sources(self.spark, self.options.source)

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.target)

    def build(self) -> None:
        """Build the warehouse, or bring it up to date."""
        options = self.options
        before = get_current_versions(self.warehouse)
        after = build(
            self.sources,
            self.warehouse,
            self.run,
            options.select,
            options.full_refresh,
            options.resume,
        )
        self._deliver(
            drift(self.warehouse, before, after)
            if options.drift and after
            else build_table_inventory(self.warehouse)
        )

    def follow(self) -> None:
        """Bring the warehouse up to date by load time, which misses no late row or change."""
        follow_loads(self.sources, self.warehouse, self.run)
        self._deliver(build_table_inventory(self.warehouse))

    def release(self) -> bool:
        """Build and check the warehouse, and release the tables that pass."""
        options = self.options
        release = run_gated_build(
            self.sources,
            self.warehouse,
            self.run,
            options.default_severity,
            not options.merge,
        )
        self._deliver(release.report)
        return release.passed

    def quarantine(self) -> None:
        """Rebuild the warehouse from the rows that pass the checks, and set the others aside with their reasons."""
        self._deliver(build_with_quarantine(self.sources, self.warehouse, self.run))

    def scheduled(self) -> bool:
        """Check freshness, update the histories and the warehouse, run every check, and log it all."""
        report = run_scheduled_pipeline(self.sources, self.warehouse, self.run)
        self._deliver(report.steps.orderBy("step", "target"))
        return report.passed

    def erase(self) -> None:
        """Erase customers from every stored table. The unused command then lists the folders left to remove."""
        listed = self.options.users
        users = (
            self.spark.read.parquet(listed)
            if listed
            else find_deleted_users(self.sources.read(USERS.source))
        )
        self._deliver(erase_customers(self.warehouse, users, self.run).report)

    def document(self) -> None:
        """Store what every table and column means, what it is built from and which checks guard it."""
        self._deliver(document_warehouse(self.warehouse, self.run))

    def check(self) -> bool:
        """Run every data check on the stored warehouse."""
        report = check_warehouse(
            self.warehouse, self.run, self.options.default_severity, self.options.select
        )
        self._deliver(report.results.orderBy("failing_rows", ascending=False))
        return report.passed

    def violations(self) -> None:
        """List what breaks one check."""
        check = find_check(
            self.run, self.options.name, self.options.model, self.options.column
        )
        self._deliver(check.violations(get_stored_tables(self.warehouse)))

    def freshness(self) -> bool:
        """Report how old the newest row of each source is."""
        thresholds = self.options.warn_after_hours, self.options.error_after_hours
        return self._deliver_verdict(
            check_source_freshness(self.sources, self.run.at, *thresholds),
            "status = 'error'",
        )

    def privacy(self) -> bool:
        """Search every stored table for personal data."""
        return self._deliver_verdict(
            build_personal_data_report(self.warehouse), "failing_rows > 0"
        )

    def snapshot(self) -> None:
        """Apply the new extracts to the order, user and product histories."""
        self._deliver(
            run_snapshots(self.sources, self.warehouse, self.run.loaded_through)
        )

    def metrics(self) -> None:
        """Compute metrics for any slice of the stored warehouse."""
        options = self.options
        tables = get_stored_tables(self.warehouse)
        where = dict(self.options.where)
        if options.to_date:
            answer = accumulate(
                tables,
                options.names,
                options.grain or "day",
                options.to_date,
                options.by,
                where,
            )
        else:
            answer = query_metrics(
                tables, options.names, options.by, options.grain, where
            )
        self._deliver(answer.orderBy(*answer.columns))

    def prices(self) -> None:
        """List the versions of one product in order."""
        self._deliver(
            price_history(
                self.warehouse.table(PRODUCTS.spec).read(), self.options.product_id
            )
        )

    def report(self) -> None:
        """Run a report on the stored warehouse."""
        self._deliver(
            run_report(self.options.name, self.warehouse, self.run, self.sources)
        )

    def learn(self) -> None:
        """Fit a model, store its predictions and print its quality."""
        learner = ML_JOBS[self.options.name]
        prediction = learner(
            get_stored_tables(self.warehouse),
            self.warehouse,
            self.run,
            self.options.cutoff,
        )
        self._deliver(prediction.rows)
        print(
            ", ".join(f"{name}: {value}" for name, value in prediction.quality.items())
        )

    def stream(self) -> None:
        """Start or resume a streaming job."""
        STREAMS[self.options.name](
            self, Pace(self.options.files_per_batch, self.options.interval)
        ).awaitTermination()

    def sql(self) -> None:
        """Run Spark SQL on the stored tables."""
        self._deliver(self.warehouse.sql(self.options.statement))

    def profile(self) -> None:
        """List every stored column with its type, its gaps and the range of its values."""
        self._deliver(profile_columns(self.warehouse))

    def register(self) -> None:
        """Show the current tables to SQL clients, as views in the session's catalog."""
        print(*self.warehouse.register(), sep="\n")

    def unused(self) -> None:
        """Print the folders that no current table needs, for a retention job. Nothing is removed."""
        for table in self.warehouse.tables():
            for folder in table.unused_folders():
                print(folder)

    def _deliver_verdict(self, report: DataFrame, blocks: str) -> bool:
        with Scratch(self.spark) as scratch:
            report = scratch.materialize(report)
            self._deliver(report)
            return report.where(blocks).isEmpty()

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(self.options.show, truncate=False)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        passed = options.command(Job(options))
    except (
        AnalysisException,
        SourceSchemaError,
        TableNotStoredError,
        ValueError,
    ) as error:
        print(f"tillhouse: {error}", file=sys.stderr)
        return 2
    return 1 if passed is False else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *shared: str) -> argparse.ArgumentParser:
        sub = subcommands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(
            command=command,
            loaded_through=None,
            active_days=ACTIVE_CUSTOMER_DAYS,
            lookback_days=0,
        )
        for option in (*shared, "--run-at", "--output", "--show"):
            sub.add_argument(option, **_shared_options()[option])
        return sub

    sub = add(
        Job.build,
        "--source",
        "--target",
        "--loaded-through",
        "--active-days",
        "--select",
    )
    sub.add_argument(
        "--full-refresh",
        action="store_true",
        help="replace the tables instead of merging into them",
    )
    sub.add_argument(
        "--resume",
        action="store_true",
        help="skip the tables already published at this run time",
    )
    sub.add_argument(
        "--lookback-days",
        type=int,
        default=0,
        help="also reload so many days before the newest row",
    )
    sub.add_argument(
        "--drift",
        action="store_true",
        help="report the rows that changed instead of the table sizes",
    )

    for command in (Job.follow, Job.scheduled, Job.quarantine):
        add(command, "--source", "--target", "--loaded-through", "--active-days")
    add(Job.check, "--target", "--active-days", "--select", "--default-severity")

    sub = add(
        Job.release,
        "--source",
        "--target",
        "--loaded-through",
        "--active-days",
        "--default-severity",
    )
    sub.add_argument(
        "--merge",
        action="store_true",
        help="merge into the stored tables instead of rebuilding them",
    )

    sub = add(Job.violations, "--target", "--active-days")
    sub.add_argument("name", help="check_name, as the check command lists it")
    sub.add_argument("--model", help="the table, if several have a check of that name")
    sub.add_argument(
        "--column", help="the column, if several have a check of that name"
    )

    whom = add(Job.erase, "--target", "--active-days").add_mutually_exclusive_group(
        required=True
    )
    whom.add_argument(
        "--users", help="Parquet table with the user_id of each customer to erase"
    )
    whom.add_argument(
        "--source",
        help="folder of the source tables, to erase those whom its latest extract lacks",
    )

    sub = add(Job.freshness, "--source")
    sub.add_argument(
        "--warn-after-hours", type=float, default=FRESHNESS_WARN_AFTER_HOURS
    )
    sub.add_argument(
        "--error-after-hours", type=float, default=FRESHNESS_ERROR_AFTER_HOURS
    )

    add(Job.snapshot, "--source", "--target", "--loaded-through")
    add(Job.prices, "--target").add_argument("product_id", type=int)

    sub = add(Job.metrics, "--target")
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "metrics:\n" + "\n".join(
        f"  {name:24} {metric.description}" for name, metric in METRICS.items()
    )
    sub.add_argument("names", nargs="+", metavar="METRIC")
    sub.add_argument(
        "--by",
        nargs="+",
        default=[],
        metavar="DIMENSION",
        help=", ".join(get_dimension_names()),
    )
    sub.add_argument("--grain", choices=GRAINS)
    sub.add_argument(
        "--to-date",
        choices=GRAINS,
        help="accumulate from the start of each such period",
    )
    sub.add_argument(
        "--where",
        nargs="+",
        type=_filter,
        default=[],
        help="DIMENSION=A, =A|B or =LEAST..GREATEST",
    )

    sub = add(Job.report, "--target", "--loaded-through", "--active-days")
    sub.add_argument("name", choices=REPORTS, metavar="REPORT", help=", ".join(REPORTS))
    sub.add_argument(
        "--source",
        help="folder of the source tables, for the reports that look at raw rows",
    )

    sub = add(Job.learn, "--target", "--active-days")
    sub.add_argument("name", choices=ML_JOBS)
    sub.add_argument(
        "--cutoff",
        type=date.fromisoformat,
        help="learn from before this date and assess after it",
    )

    sub = add(Job.stream, "--source", "--target", "--active-days")
    sub.add_argument("name", choices=STREAMS)
    sub.add_argument(
        "--interval",
        help="keep running, as in '5 minutes' (default: work off what has arrived)",
    )
    sub.add_argument("--files-per-batch", type=int)

    add(Job.sql, "--target").add_argument("statement")
    for command in (Job.document, Job.privacy, Job.profile, Job.register, Job.unused):
        add(command, "--target")
    return parser


def _shared_options() -> dict[str, dict]:
    now = datetime.now(UTC).isoformat(timespec="seconds")
    return {
        "--source": {"required": True, "help": "folder of the source tables"},
        "--target": {"required": True, "help": "root folder of the warehouse"},
        "--run-at": {
            "type": _time,
            "default": now,
            "help": "run time, UTC unless it has a zone (default: now)",
        },
        "--loaded-through": {
            "type": _time,
            "help": "ignore the source rows loaded or extracted after this time",
        },
        "--active-days": {
            "type": int,
            "help": "how long a buyer stays active (default: %(default)s)",
        },
        "--select": {
            "nargs": "+",
            "default": list(LAYER_SCHEMAS),
            "help": "layers or tables (default: all)",
        },
        "--default-severity": {
            "choices": SEVERITIES,
            "default": "error",
            "help": "whether failures block",
        },
        "--output": {
            "help": "write the result as Parquet to this new folder instead of printing it"
        },
        "--show": {
            "type": int,
            "default": 100,
            "metavar": "ROWS",
            "help": "how many rows to print",
        },
    }


def _time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time


def _filter(text: str) -> tuple[str, object]:
    dimension, wanted = text.split("=", 1)
    if ".." in wanted:
        return dimension, Between(*(bound or None for bound in wanted.split("..", 1)))
    return dimension, wanted.split("|")
