"""Incremental sales aggregates over the item feed, with retractions when a later row cancels or reassigns an item.

A micro-batch only applies deltas to the stored totals. Items are never re-aggregated for a customer or day, so a batch
costs no more when it touches a hot key such as the guest account.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.money import MONEY_TYPE, total
from tillhouse.models.enriched import DERIVED_COLUMNS
from tillhouse.models.marts import build_customer_mart
from tillhouse.models.staging import ITEMS
from tillhouse.operators.frames import labels, union_by_name
from tillhouse.operators.lookup import join_dimensions
from tillhouse.operators.merge import (
    add_up,
    cancel_out,
    build_changelog,
    having_keys,
    net,
)
from tillhouse.plans.tables import TableProvider, get_stored_tables
from tillhouse.settings import Run
from tillhouse.sources import Sources
from tillhouse.storage import TableSpec, Warehouse
from tillhouse.storage.warehouse import STREAMING_SCHEMA
from tillhouse.streaming.batches import KeyedStateStore, MicroBatch, Pace, start

DAILY_REVENUE = TableSpec(STREAMING_SCHEMA, "live_daily_revenue")
CUSTOMER_VALUE = TableSpec(STREAMING_SCHEMA, "live_customer_value")

_ORDER_COUNTS_STATE = KeyedStateStore(
    "live_customer_value_orders",
    ["order_id", "user_id"],
    partial(net, key=["order_id", "user_id"]),
)
_DAILY_TOTALS_STATE = KeyedStateStore(
    "live_customer_value_days", ["user_id"], partial(net, key=["user_id", "order_date"])
)
_DAILY_TOTALS_SCHEMA = (
    "user_id bigint, order_date date, orders bigint, items bigint, priced_items bigint,"
    f" revenue {MONEY_TYPE}, margin {MONEY_TYPE}"
)


def start_daily_revenue(
    sources: Sources, warehouse: Warehouse, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain items sold, revenue and margin per day and channel. Requires the staged user and product tables."""
    dimensions = _load_dimensions(get_stored_tables(warehouse))
    key = ["order_date", "acquisition_channel"]
    measure_exprs = [
        "weight AS items_sold",
        _signed_amount_expr("sale_price", "revenue"),
        _signed_amount_expr("item_margin", "gross_margin"),
    ]

    def apply_batch(items_df: DataFrame, batch: MicroBatch) -> None:
        sales_deltas_df = _compute_sales_deltas(
            batch, DAILY_REVENUE, items_df, dimensions
        )
        batch.merge(
            DAILY_REVENUE,
            net(sales_deltas_df.selectExpr(*key, *measure_exprs), key),
            key,
            add_up,
        )

    return start(
        _read_cleaned_items(sources, pace), warehouse, DAILY_REVENUE, apply_batch, pace
    )


def start_customer_value(
    sources: Sources, warehouse: Warehouse, run: Run, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain the customer mart as of the run date. Requires the staged user and product tables.

    Distinct order counts and first and last order dates are not additive, so the job uses two more state stores. One
    counts the items per customer and order, to detect when an order enters or leaves the distinct count. The other
    holds daily totals per customer, from which the customers in a batch are recomputed. A full refresh happens only
    if the users or the run date have changed since the job last started.
    """
    get_table = get_stored_tables(warehouse)
    users_df = get_table("stg_users")
    dimensions = _load_dimensions(get_table)

    def apply_batch(items_df: DataFrame, batch: MicroBatch) -> None:
        sales_deltas_df = _compute_sales_deltas(
            batch, CUSTOMER_VALUE, items_df, dimensions
        )
        orders_update = batch.book(
            _ORDER_COUNTS_STATE, _compute_order_deltas(sales_deltas_df)
        )
        daily_update = batch.book(
            _DAILY_TOTALS_STATE,
            _compute_daily_deltas(sales_deltas_df, orders_update.changes),
        )
        affected_users_df = having_keys(
            users_df, daily_update.entries.select("user_id").distinct(), ["user_id"]
        )
        batch.merge(
            CUSTOMER_VALUE,
            build_customer_mart(
                affected_users_df, _aggregate_purchases(daily_update.after), run
            ),
            ["user_id"],
        )

    mart_table = warehouse.table(CUSTOMER_VALUE)
    state_table = warehouse.table(_DAILY_TOTALS_STATE.spec)
    if mart_table.current() is None or _is_outdated(mart_table.read(), users_df, run):
        daily_totals_df = (
            _DAILY_TOTALS_STATE.settle(state_table.read())
            if state_table.current()
            else labels(warehouse.spark, [], _DAILY_TOTALS_SCHEMA)
        )
        customers_df = build_customer_mart(
            users_df, _aggregate_purchases(daily_totals_df), run
        ).selectExpr("*", "1L AS weight")
        mart_table.publish(
            replace(
                mart_table.draft(customers_df.orderBy("user_id")), is_changelog=True
            ),
            run.at,
        )
    return start(
        _read_cleaned_items(sources, pace), warehouse, CUSTOMER_VALUE, apply_batch, pace
    )


def _is_outdated(customers_df: DataFrame, users_df: DataFrame, run: Run) -> bool:
    """Return whether the current users or run date would change any customer row, given the same purchases."""
    purchases_df = customers_df.where("total_items > 0").selectExpr(
        "user_id",
        *(
            "total_orders AS orders",
            "total_items AS items",
            "total_items AS priced_items",
        ),
        *(
            "lifetime_value AS revenue",
            "lifetime_margin AS margin",
            "first_order_date",
            "last_order_date",
        ),
    )
    changes_df = build_changelog(
        customers_df, build_customer_mart(users_df, purchases_df, run)
    )
    return not cancel_out(changes_df.drop("avg_item_value")).isEmpty()


def _read_cleaned_items(sources: Sources, pace: Pace) -> DataFrame:
    """Stream cleaned items with only the required columns, as Spark does not prune columns across ``foreachBatch``."""
    return ITEMS.without_milestones().clean(
        sources.stream(ITEMS.source, pace.files_per_batch)
    )


def _load_dimensions(get_table: TableProvider) -> dict[str, DataFrame]:
    return {
        "user_id": get_table("stg_users").selectExpr(
            "user_id", "acquisition_channel", "true AS has_user"
        ),
        "product_id": get_table("stg_products").selectExpr(
            "product_id", "cost", "true AS has_product"
        ),
    }


def _compute_sales_deltas(
    batch: MicroBatch,
    target: TableSpec,
    items_df: DataFrame,
    dimensions: dict[str, DataFrame],
) -> DataFrame:
    """Append items to the job's deduplication state store and return the resulting sales inserts and retractions.

    Each row is stored with the channel and margin it was counted with, so a later retraction reverses exactly those
    values, even if the user or product has since changed.
    """
    enriched_df = join_dimensions(
        ITEMS.pick(items_df), dimensions, spread_by=ITEMS.key, how="left"
    ).selectExpr(
        *items_df.columns,
        "acquisition_channel",
        *(
            f"{DERIVED_COLUMNS[name]} AS {name}"
            for name in ("order_date", "item_margin")
        ),
        f"has_user AND has_product AND {DERIVED_COLUMNS['is_revenue_item']} AS is_sale",
    )
    return batch.book(
        KeyedStateStore(f"{target.name}_items", [ITEMS.key], ITEMS.pick), enriched_df
    ).changes.where("is_sale")


def _compute_order_deltas(sales_deltas_df: DataFrame) -> DataFrame:
    return _ORDER_COUNTS_STATE.settle(
        sales_deltas_df.where("order_id IS NOT NULL").selectExpr(
            "user_id", "order_id", "weight AS items"
        )
    )


def _compute_daily_deltas(
    sales_deltas_df: DataFrame, order_changes_df: DataFrame
) -> DataFrame:
    """Compute deltas per customer and day. Orders can span days, so they are counted on a row with a null date."""
    item_deltas_df = sales_deltas_df.selectExpr(
        "user_id",
        "order_date",
        "weight AS items",
        "if(sale_price IS NULL, 0, weight) AS priced_items",
        _signed_amount_expr("sale_price", "revenue"),
        _signed_amount_expr("item_margin", "margin"),
    )
    return _DAILY_TOTALS_STATE.settle(
        union_by_name(
            [item_deltas_df, order_changes_df.selectExpr("user_id", "weight AS orders")]
        )
    )


def _aggregate_purchases(daily_totals_df: DataFrame) -> DataFrame:
    return daily_totals_df.groupBy("user_id").agg(
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("orders", "items", "priced_items")
        ),
        *(total(amount_col).alias(amount_col) for amount_col in ("revenue", "margin")),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def _signed_amount_expr(amount_col: str, alias: str) -> str:
    return f"if(weight > 0, {amount_col}, -{amount_col}) AS {alias}"
