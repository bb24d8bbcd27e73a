"""Built-in snapshot jobs and history reports. Each takes a SparkSession and the source table directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.history import customers, orders, products
from tillhouse.history.snapshots import (
    ORDERS,
    PRODUCTS,
    USERS,
    SnapshotSpec,
    catch_up,
    derive_history,
    get_extract_times,
    run_snapshots,
)
from tillhouse.plans.tables import ENRICHED, get_closing_run_tables
from tillhouse.settings import CLOSING_RUN, DECEMBER_RUN
from tillhouse.sources import Sources
from tillhouse.storage import Warehouse


def snapshot_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build all three snapshot tables one extract at a time, and return the change counts per extract."""
    return run_snapshots(Sources(spark, source_dir), Warehouse.temporary(spark))


def snp_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stored SCD2 history of each order's status and fulfilment timestamps."""
    return _stored(spark, source_dir, ORDERS)


def snp_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stored SCD2 history of each customer's location."""
    return _stored(spark, source_dir, USERS)


def snp_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stored SCD2 history of each product's name, category, cost and list price."""
    return _stored(spark, source_dir, PRODUCTS)


def snp_orders_hard_deletes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders that were hard-deleted from the source, including those that later reappeared."""
    return orders.find_hard_deletes(_load_history(spark, source_dir, ORDERS))


def snap_fulfilment_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average days to ship and to deliver an order."""
    return orders.fulfilment_days(_load_history(spark, source_dir, ORDERS))


def snap_stuck_processing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders that are over a week old and still in Processing at the end of 2025."""
    return orders.find_stuck_orders(
        _load_history(spark, source_dir, ORDERS), CLOSING_RUN.at
    )


def snap_time_in_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the time orders take to move from each status to the next."""
    return orders.time_in_status(_load_history(spark, source_dir, ORDERS))


def snap_return_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distribution of days from delivery to return."""
    return orders.return_lag(_load_history(spark, source_dir, ORDERS))


def snap_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order counts by status as of each extract."""
    extract_times = get_extract_times(Sources(spark, source_dir).read(ORDERS.source))
    return orders.order_backlog(_load_history(spark, source_dir, ORDERS), extract_times)


def snap_price_history(
    spark: SparkSession, source_dir: str, product_id: int | None = None
) -> DataFrame:
    """Return the cost and list price of each version, for all products or for one product sorted by version."""
    return products.price_history(
        _load_history(spark, source_dir, PRODUCTS), product_id
    )


def snap_price_increases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return products whose list price increased in their latest version."""
    return products.price_increases(_load_history(spark, source_dir, PRODUCTS))


def snap_price_change_response(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product sales in the four weeks before and after each list price change."""
    tables = get_closing_run_tables(spark, source_dir)
    history = _load_history(spark, source_dir, PRODUCTS)
    extract_times = get_extract_times(tables(PRODUCTS.source))
    return products.price_change_response(
        history,
        extract_times,
        tables("raw_products"),
        tables(ENRICHED),
        CLOSING_RUN.day,
    )


def snap_cost_at_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each sold item's margin using the product cost at sale time."""
    return products.cost_at_sale(
        _load_history(spark, source_dir, PRODUCTS),
        get_closing_run_tables(spark, source_dir)(ENRICHED),
    )


def snap_category_reclass(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue by category at sale time and current category, showing the effect of reclassification."""
    items = get_closing_run_tables(spark, source_dir)(ENRICHED)
    return products.category_reclassification(
        _load_history(spark, source_dir, PRODUCTS), items
    )


def snap_location_at_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order with the customer's location at order time."""
    staged_orders = get_closing_run_tables(spark, source_dir)("stg_orders")
    return customers.location_at_order(
        _load_history(spark, source_dir, USERS), staged_orders
    )


def snap_customer_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return counts of customer moves between and within countries."""
    return customers.customer_moves(_load_history(spark, source_dir, USERS))


def _stored(spark: SparkSession, source_dir: str, snapshot: SnapshotSpec) -> DataFrame:
    """Backfill the snapshot in the December run, apply later extracts incrementally, and return the stored table."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.temporary(spark)
    for run in (DECEMBER_RUN, CLOSING_RUN):
        catch_up(sources, warehouse, snapshot, through=run.loaded_through)
    return warehouse.table(snapshot.spec).read()


def _load_history(
    spark: SparkSession, source_dir: str, snapshot: SnapshotSpec
) -> DataFrame:
    return derive_history(Sources(spark, source_dir), snapshot)
