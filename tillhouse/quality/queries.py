"""Predefined data quality queries as of the 2025 year-end close. Each takes a session and the source directory.

Warehouse-wide checks build and persist the warehouse first, so that each table is computed only once. The others derive
only the one or two tables they need.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tillhouse.history.snapshots import SNAPSHOTS, USERS, catch_up
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.build import update
from tillhouse.plans.queries import replay_runs
from tillhouse.plans.tables import (
    ENRICHED,
    MODELS,
    get_closing_run_tables,
    get_derived_tables,
    get_stored_tables,
    include_upstream_tables,
)
from tillhouse.quality import audits, freshness, histories, suite
from tillhouse.quality.checks import Unique, count_failures
from tillhouse.quality.quarantine import build_with_quarantine, get_quarantine_reasons
from tillhouse.quality.release import build_candidates, release
from tillhouse.session import run_concurrently
from tillhouse.settings import CLOSING_RUN, DECEMBER_RUN, MONTHLY_RUNS
from tillhouse.sources import Sources
from tillhouse.sources.schemas import RAW_SCHEMAS
from tillhouse.storage import Warehouse

_CHECK_COUNT_COLUMNS = ("model", "column_name", "checked_rows", "failing_rows")


def quality_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the severity, failing row count and status of every check on a freshly built warehouse."""
    return suite.check_warehouse(
        _build_warehouse(spark, source_dir), CLOSING_RUN
    ).results


def warehouse_gated_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attempt to release a rebuild over the December warehouse, with default severity ``error`` and then ``warn``."""
    sources = Sources(spark, source_dir)
    warehouse = replay_runs(sources, [DECEMBER_RUN])
    candidates = build_candidates(sources, warehouse, CLOSING_RUN)
    return union_by_name(
        [
            release(warehouse, candidates, severity).report
            for severity in ("error", "warn")
        ]
    )


def warehouse_quarantine_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the warehouse from the valid rows, and return each quarantined row with every check it fails."""
    warehouse = Warehouse.temporary(spark)
    build_with_quarantine(Sources(spark, source_dir), warehouse, CLOSING_RUN)
    return get_quarantine_reasons(warehouse)


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the age of the latest row in each source table."""
    return freshness.check_source_freshness(Sources(spark, source_dir), CLOSING_RUN.at)


def dq_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count duplicate keys in the warehouse, where none are allowed, and in the sources, where they are expected."""
    sources = Sources(spark, source_dir)
    stored_tables = get_stored_tables(_build_warehouse(spark, source_dir))
    source_key_checks = [
        Unique(model=table, column=schema.names[0])
        for table, schema in RAW_SCHEMAS.items()
    ]

    def read_table(name: str) -> DataFrame:
        return stored_tables(name) if name in MODELS else sources.read(name)

    return count_failures(
        read_table, suite.UNIQUE_KEY_CHECKS + source_key_checks
    ).select(*_CHECK_COUNT_COLUMNS)


def dq_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count nulls in each required column."""
    return count_failures(
        get_stored_tables(_build_warehouse(spark, source_dir)), suite.NOT_NULL_CHECKS
    ).select(*_CHECK_COUNT_COLUMNS)


def dq_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows whose status is not an accepted value."""
    return count_failures(
        get_closing_run_tables(spark, source_dir), suite.ACCEPTED_VALUES_CHECKS
    ).select(*_CHECK_COUNT_COLUMNS, "failing_values")


def dq_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orphan rows that reference a missing order, product or user."""
    return count_failures(
        get_closing_run_tables(spark, source_dir), suite.FOREIGN_KEY_CHECKS
    ).select(*_CHECK_COUNT_COLUMNS, "failing_values")


def dq_accepted_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count rows with a price, count or percentage outside its accepted range."""
    required_tables = include_upstream_tables(
        check.model for check in suite.ACCEPTED_RANGE_CHECKS
    )
    warehouse = replay_runs(
        Sources(spark, source_dir), [CLOSING_RUN], select=tuple(required_tables)
    )
    return count_failures(
        get_stored_tables(warehouse), suite.ACCEPTED_RANGE_CHECKS
    ).select(*_CHECK_COUNT_COLUMNS)


def dq_revenue_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count items by status and flag, including those incorrectly flagged as revenue."""
    return suite.count_flags_by_status(
        get_closing_run_tables(spark, source_dir)(ENRICHED)
    )


def dq_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile revenue by month with revenue by channel, for both full and incremental builds."""
    check = suite.REVENUE_RECONCILIATION_CHECK
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    marts = [MODELS[check.model], MODELS[check.other_model]]
    for run in MONTHLY_RUNS:
        rebuilt_tables = get_derived_tables(
            sources, run, computed_once=[ENRICHED], milestones=False
        )
        run_concurrently(
            spark, lambda mart: update(warehouse, mart, rebuilt_tables, run), marts
        )
    tables_by_mode = {
        "full": rebuilt_tables,
        "incremental": get_stored_tables(warehouse),
    }
    return union_by_name(
        check.compare(tables).select(
            lit(mode).alias("build_mode"),
            col("total").alias("order_performance_revenue"),
            col("other_total").alias("channel_revenue"),
            "discrepancy",
            when(col("agree"), "pass").otherwise("fail").alias("status"),
        )
        for mode, tables in tables_by_mode.items()
    )


def dq_customer_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate customer statuses on the build date, and count how many are stale a week later."""
    runs = (CLOSING_RUN, replace(CLOSING_RUN, at=CLOSING_RUN.at + timedelta(days=7)))
    # These checks are not column-specific, so reuse the column label to distinguish the dates within a single scan.
    checks = [
        replace(check, column=run.day.isoformat())
        for run in runs
        for check in (suite.active_recent(run), suite.NEVER_ORDERED_ZERO_LTV_CHECK)
    ]
    return count_failures(get_closing_run_tables(spark, source_dir), checks).select(
        "check_name",
        col("column_name").cast("date").alias("checked_on"),
        "checked_rows",
        "failing_rows",
    )


def dq_returned_has_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """List returned items that have no return timestamp. This check is a non-blocking warning."""
    return suite.RETURNED_HAS_DATE_CHECK.violations(
        get_closing_run_tables(spark, source_dir, milestones=True)
    )


def dq_no_future_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """List items dated after the run timestamp."""
    return suite.no_future_orders(CLOSING_RUN).violations(
        get_closing_run_tables(spark, source_dir)
    )


def dq_sale_price_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """List items sold far above their retail price. This check is a non-blocking warning."""
    return suite.SALE_PRICE_BOUNDS_CHECK.violations(
        get_closing_run_tables(spark, source_dir)
    )


def dq_pii_absent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report rows with PII, detected by column name or content, in the nine stored tables and the user history."""
    warehouse = _build_warehouse(spark, source_dir)
    catch_up(Sources(spark, source_dir), warehouse, USERS)
    return audits.build_personal_data_report(warehouse)


def dq_fulfilment_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count orders and items that have out-of-order timestamps or lack the timestamp their status requires."""
    tables = get_closing_run_tables(spark, source_dir, milestones=True)
    return count_failures(tables, audits.TIMELINE_CHECKS).select(
        "check_name", *_CHECK_COUNT_COLUMNS
    )


def dq_history_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the three history tables for versions that overlap, end before they start, or record no change."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark,
        lambda snapshot: catch_up(sources, warehouse, snapshot),
        SNAPSHOTS.values(),
    )
    return histories.check_history_integrity(
        lambda name: warehouse.table(SNAPSHOTS[name].spec).read()
    )


def dq_staging_against_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile staged orders, users and products with the source extracts to find deleted, changed or missing rows."""
    return histories.staging_against_extracts(
        get_closing_run_tables(spark, source_dir, milestones=True)
    )


def _build_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    return replay_runs(Sources(spark, source_dir), [CLOSING_RUN])
