"""Predefined runs of the warehouse jobs.

Each query takes a Spark session and the source directory, writes its tables to a temporary warehouse and returns the
stored result. Incremental jobs replay the monthly runs from November 2025 through the year-end close.
"""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.merge import CHANGED_AT
from tillhouse.plans import audit
from tillhouse.plans.build import build, draft, update
from tillhouse.plans.loads import follow_loads
from tillhouse.plans.tables import (
    CUSTOMERS,
    ENRICHED,
    LAYER_SCHEMAS,
    MODELS,
    get_derived_tables,
    get_stored_tables,
)
from tillhouse.settings import (
    CLOSING_RUN,
    DECEMBER_RUN,
    MONTHLY_RUNS,
    NOVEMBER_RUN,
    Run,
)
from tillhouse.sources import Sources
from tillhouse.storage import Warehouse


def stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest cleaned record for each order."""
    return _build_table_once(spark, source_dir, "stg_orders")


def stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest cleaned record for each order item."""
    return _build_table_once(spark, source_dir, "stg_order_items")


def stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest cleaned record for each user, with PII removed."""
    return _build_table_once(spark, source_dir, "stg_users")


def stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the cleaned catalog, one row per product."""
    return _build_table_once(spark, source_dir, "stg_products")


def int_order_items_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order items enriched with product and customer attributes, margin and outcome."""
    return _build_table_once(spark, source_dir, ENRICHED)


def mart_order_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly order, revenue and margin trends."""
    return _build_table_once(spark, source_dir, "mart_order_performance")


def mart_customer_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer and revenue metrics by acquisition channel."""
    return _build_table_once(spark, source_dir, "mart_customer_acquisition")


def mart_product_category_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return losses from product returns by category."""
    return _build_table_once(spark, source_dir, "mart_product_category_returns")


def mart_customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the lifetime value, tenure and status of each customer."""
    return _build_table_once(spark, source_dir, CUSTOMERS)


def mart_customer_lifetime_value_60d(
    spark: SparkSession, source_dir: str, active_days: int = 60
) -> DataFrame:
    """Return the customer mart with a shorter activity window."""
    return _build_table_once(
        spark, source_dir, CUSTOMERS, replace(CLOSING_RUN, active_days=active_days)
    )


def inc_stg_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage orders incrementally, loading only those created since the previous run."""
    return _replay_table(spark, source_dir, "stg_orders")


def inc_stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage order items incrementally, loading only those created since the previous run."""
    return _replay_table(spark, source_dir, "stg_order_items")


def inc_stg_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage users incrementally, loading only those who registered since the previous run."""
    return _replay_table(spark, source_dir, "stg_users")


def inc_stg_order_items_lookback(
    spark: SparkSession, source_dir: str, lookback_days: int = 30
) -> DataFrame:
    """Stage order items incrementally, with a lookback window for late-arriving rows, cancellations and returns."""
    runs = [replace(run, lookback_days=lookback_days) for run in MONTHLY_RUNS]
    return _replay_table(spark, source_dir, "stg_order_items", runs)


def merge_stg_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the full catalog on each run, tracking when each product last changed."""
    return _replay_table(spark, source_dir, "stg_products")


def inc_int_order_items_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table incrementally, updating staging and then enriching only the new items on each run."""
    warehouse = replay_runs(
        Sources(spark, source_dir),
        MONTHLY_RUNS,
        select=(*MODELS[ENRICHED].inputs, ENRICHED),
    )
    return get_stored_tables(warehouse)(ENRICHED)


def inc_mart_order_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the monthly mart incrementally, rewriting only recent months on each run."""
    return _replay_table(spark, source_dir, "mart_order_performance")


def merge_mart_customer_acquisition(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute and merge the channel mart on each run, tracking when each channel last changed."""
    return _replay_table(spark, source_dir, "mart_customer_acquisition")


def merge_mart_product_category_returns(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Recompute and merge the category mart on each run, tracking when each category last changed."""
    return _replay_table(spark, source_dir, "mart_product_category_returns")


def merge_mart_customer_lifetime_value(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Recompute and merge the customer mart on each run, tracking when each customer last changed."""
    return _replay_table(spark, source_dir, CUSTOMERS)


def warehouse_full_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all nine tables and return each table's target schema, row count and control total."""
    return audit.build_table_inventory(
        replay_runs(Sources(spark, source_dir), [CLOSING_RUN])
    ).drop("built_at")


def warehouse_incremental_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all nine tables incrementally and return their row counts after each run."""
    return audit.get_run_history(replay_runs(Sources(spark, source_dir), MONTHLY_RUNS))


def warehouse_runs_by_load_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh all nine tables using load-time watermarks to avoid drift, and return their row counts after each run."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    for run in MONTHLY_RUNS:
        follow_loads(sources, warehouse, run)
    return audit.get_run_history(warehouse)


def warehouse_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all nine tables and profile each column's data type, null and empty counts, and value range."""
    return audit.profile_columns(replay_runs(Sources(spark, source_dir), [CLOSING_RUN]))


def warehouse_layer_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild staging and then the marts of the December warehouse, skip the fact table, and return the inventory."""
    sources = Sources(spark, source_dir)
    warehouse = replay_runs(sources, [DECEMBER_RUN])
    for layer in ("staging", "marts"):
        build(sources, warehouse, CLOSING_RUN, select=[layer], full_refresh=True)
    return audit.build_table_inventory(warehouse).select(
        "model", "row_count", "control_total", "built_at"
    )


def warehouse_restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate a failure during the closing run's fact table write, resume the run, and return the customer mart."""
    sources = Sources(spark, source_dir)
    interrupted_warehouse = replay_runs(sources, [NOVEMBER_RUN, DECEMBER_RUN])
    build(sources, interrupted_warehouse, CLOSING_RUN, select=["staging"])
    draft(
        interrupted_warehouse,
        MODELS[ENRICHED],
        get_stored_tables(interrupted_warehouse),
        CLOSING_RUN,
    )

    restarted_warehouse = Warehouse(spark, interrupted_warehouse.root)
    build(sources, restarted_warehouse, CLOSING_RUN, resume=True)
    return get_stored_tables(restarted_warehouse)(CUSTOMERS).drop(CHANGED_AT)


def warehouse_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fully refresh an incrementally loaded warehouse and count the drifted rows in each table."""
    sources = Sources(spark, source_dir)
    warehouse = replay_runs(sources, MONTHLY_RUNS)
    incremental_versions = audit.get_current_versions(warehouse)
    return audit.drift(
        warehouse,
        incremental_versions,
        build(sources, warehouse, CLOSING_RUN, full_refresh=True),
    )


def replay_runs(
    sources: Sources,
    runs: Iterable[Run],
    select: tuple[str, ...] = tuple(LAYER_SCHEMAS),
) -> Warehouse:
    """Execute the given runs in a temporary warehouse and return it."""
    warehouse = Warehouse.temporary(sources.spark)
    for run in runs:
        build(sources, warehouse, run, select)
    return warehouse


def _replay_table(
    spark: SparkSession, source_dir: str, name: str, runs: Iterable[Run] = MONTHLY_RUNS
) -> DataFrame:
    """Return one table as stored after the given runs, recomputing its inputs from the sources on each run."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    model = MODELS[name]
    for run in runs:
        update(
            warehouse,
            model,
            get_derived_tables(sources, run, milestones=model.layer != "marts"),
            run,
        )
    return get_stored_tables(warehouse)(name)


def _build_table_once(
    spark: SparkSession, source_dir: str, name: str, run: Run = CLOSING_RUN
) -> DataFrame:
    return _replay_table(spark, source_dir, name, [run]).drop(CHANGED_AT)
