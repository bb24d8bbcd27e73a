"""Entry points that run the streaming jobs to completion.

Each takes a Spark session and the source directory, streams all available data into a temporary warehouse and returns
the resulting table.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.build import build
from tillhouse.settings import CLOSING_RUN
from tillhouse.sources import Sources
from tillhouse.storage import Warehouse
from tillhouse.streaming import items, orders, sales


def stream_stg_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current state of every item."""
    warehouse = Warehouse.temporary(spark)
    items.start_staged_items(Sources(spark, source_dir), warehouse).awaitTermination()
    return warehouse.table(items.STAGED_ITEMS).read().drop("loaded_at")


def stream_load_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return volume, data quality and freshness metrics for the item feed per load date."""
    warehouse = Warehouse.temporary(spark)
    items.start_load_monitor(Sources(spark, source_dir), warehouse).awaitTermination()
    return warehouse.table(items.LOAD_MONITOR).read()


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and margin per day and channel, net of cancellations and returns."""
    sources = Sources(spark, source_dir)
    warehouse = _build_warehouse_with_dimensions(sources)
    sales.start_daily_revenue(sources, warehouse).awaitTermination()
    return warehouse.table(sales.DAILY_REVENUE).read()


def stream_customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the customer mart as of the end of 2025, built incrementally from the item feed."""
    sources = Sources(spark, source_dir)
    warehouse = _build_warehouse_with_dimensions(sources)
    sales.start_customer_value(sources, warehouse, CLOSING_RUN).awaitTermination()
    return warehouse.table(sales.CUSTOMER_VALUE).read()


def stream_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every change to an order's status or fulfilment times across all loads."""
    warehouse = Warehouse.temporary(spark)
    orders.start_order_history(Sources(spark, source_dir), warehouse).awaitTermination()
    return warehouse.table(orders.ORDER_HISTORY).read()


def stream_order_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the expected and received item counts per order id, including items with no matching order."""
    warehouse = Warehouse.temporary(spark)
    orders.start_order_completeness(
        Sources(spark, source_dir), warehouse
    ).awaitTermination()
    completeness_df = warehouse.table(orders.ORDER_COMPLETENESS).read()
    return completeness_df.select(
        "order_id", "announced_items", "received_items", "match_state"
    )


def _build_warehouse_with_dimensions(sources: Sources) -> Warehouse:
    warehouse = Warehouse.temporary(sources.spark)
    build(sources, warehouse, CLOSING_RUN, select=["stg_users", "stg_products"])
    return warehouse
