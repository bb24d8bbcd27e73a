"""Preconfigured end-to-end runs of the governance jobs. Each takes a SparkSession and the source directory."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.governance.documentation import document_warehouse
from tillhouse.governance.erasure import find_deleted_users, erase_customers
from tillhouse.governance.schedule import RUN_LOG, run_scheduled_pipeline
from tillhouse.history.snapshots import ORDERS, SNAPSHOTS, USERS, SnapshotSpec, catch_up
from tillhouse.operators.merge import CHANGED_AT
from tillhouse.plans.queries import replay_runs
from tillhouse.session import run_concurrently
from tillhouse.settings import CLOSING_RUN, MONTHLY_RUNS
from tillhouse.sources import Sources
from tillhouse.storage import Warehouse


def warehouse_scheduled_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Execute the three monthly runs through the 2025 year-end close and return the run log."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    for run in MONTHLY_RUNS:
        run_scheduled_pipeline(sources, warehouse, run)
    return warehouse.table(RUN_LOG).read()


def warehouse_erase_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Erase the customers deleted from the source and return the erasure report for each model and snapshot."""
    sources = Sources(spark, source_dir)
    warehouse = _build_warehouse_with_snapshots(sources, [USERS, ORDERS])
    return erase_customers(
        warehouse, find_deleted_users(sources.read(USERS.source)), CLOSING_RUN
    ).report


def warehouse_documentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the data dictionary for the nine models and three snapshots, excluding the change-tracking column."""
    warehouse = _build_warehouse_with_snapshots(
        Sources(spark, source_dir), SNAPSHOTS.values()
    )
    return document_warehouse(warehouse, CLOSING_RUN).where(
        col("column_name") != CHANGED_AT
    )


def _build_warehouse_with_snapshots(
    sources: Sources, snapshots: Collection[SnapshotSpec]
) -> Warehouse:
    warehouse = replay_runs(sources, [CLOSING_RUN])
    run_concurrently(
        sources.spark,
        lambda snapshot: catch_up(sources, warehouse, snapshot),
        snapshots,
    )
    return warehouse
