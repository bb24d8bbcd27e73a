"""Scheduled pipeline entry point: source freshness, SCD2 snapshots, the incremental build, and data quality checks."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.times import timestamp_literal
from tillhouse.history.snapshots import SNAPSHOTS, catch_up
from tillhouse.operators.frames import labels, count_rows_per_frame, union_by_name
from tillhouse.plans.build import build
from tillhouse.plans.tables import MODELS
from tillhouse.quality.freshness import check_source_freshness
from tillhouse.quality.suite import check_warehouse
from tillhouse.session import run_concurrently
from tillhouse.settings import Run
from tillhouse.sources import Sources
from tillhouse.storage import TableSpec, Warehouse
from tillhouse.storage.warehouse import QUALITY_SCHEMA

log = logging.getLogger(__name__)

RUN_LOG = TableSpec(QUALITY_SCHEMA, "run_log")
CHECK_LOG = TableSpec(QUALITY_SCHEMA, "check_log")


@dataclass(frozen=True)
class RunReport:
    """A run's log rows and overall result. Failed checks and stale sources fail the run; warnings do not."""

    steps: DataFrame
    passed: bool


def run_scheduled_pipeline(
    sources: Sources, warehouse: Warehouse, run: Run
) -> RunReport:
    """Run all four steps regardless of earlier statuses, and log the results to :data:`RUN_LOG` and :data:`CHECK_LOG`.

    The run log has a ``status`` and a ``row_count`` for each ``step`` and ``target``. Depending on the step, it counts
    source rows, stored versions, stored rows, or rows that fail checks. A rerun replaces its rows in both logs.
    """
    freshness_results = check_source_freshness(
        sources, run.at, loaded_through=run.loaded_through, count_rows=True
    )
    freshness_log = freshness_results.selectExpr(
        "source_table AS target", "status", "row_count"
    )

    # The snapshots and the build share no tables, so run them concurrently to make use of idle cores.
    snapshot_jobs = [
        partial(catch_up, sources, warehouse, snapshot, run.loaded_through)
        for snapshot in SNAPSHOTS.values()
    ]
    run_concurrently(
        sources.spark,
        lambda job: job(),
        [partial(build, sources, warehouse, run), *snapshot_jobs],
    )
    quality_report = check_warehouse(warehouse, run)
    check_results = quality_report.results

    version_counts = count_rows_per_frame(
        {
            name: warehouse.table(snapshot.spec).read()
            for name, snapshot in SNAPSHOTS.items()
        },
        "target",
    )
    build_rows = (
        {"target": name, "status": "pass", "row_count": quality_report.table_rows[name]}
        for name in MODELS
    )
    snapshot_log = version_counts.withColumn("status", lit("pass"))
    build_log = labels(
        warehouse.spark, build_rows, "target string, status string, row_count bigint"
    )

    worst_status = expr(
        "CASE WHEN some(status = 'fail') THEN 'fail' WHEN some(status = 'warn') THEN 'warn' ELSE 'pass' END"
    )
    check_summary = check_results.groupBy(col("model").alias("target")).agg(
        worst_status.alias("status"), F.sum("failing_rows").alias("row_count")
    )
    step_logs = {
        "freshness": freshness_log,
        "snapshot": snapshot_log,
        "build": build_log,
        "check": check_summary,
    }
    log_entries = union_by_name(
        df.withColumn("step", lit(step)) for step, df in step_logs.items()
    )

    _write_run_log(warehouse, CHECK_LOG, check_results, run)
    run_log = _write_run_log(
        warehouse,
        RUN_LOG,
        log_entries.select("step", "target", "status", "row_count"),
        run,
    )
    passed = run_log.where("status IN ('fail', 'error')").isEmpty()
    log.log(
        logging.INFO if passed else logging.ERROR,
        "the run of %s %s",
        run.at,
        "passed" if passed else "failed",
    )
    return RunReport(run_log, passed)


def _write_run_log(
    warehouse: Warehouse, spec: TableSpec, df: DataFrame, run: Run
) -> DataFrame:
    table = warehouse.table(spec)
    table.publish(
        table.draft_merge(
            df.select(timestamp_literal(run.at).alias("run_at"), "*"), ["run_at"]
        ),
        run.at,
    )
    return table.read().where(col("run_at") == timestamp_literal(run.at))
