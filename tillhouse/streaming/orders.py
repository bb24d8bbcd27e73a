"""Streaming jobs on the order feed: status history between extracts, and reconciliation of orders with their items."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from tillhouse.models.staging import ITEMS, MILESTONE_COLUMNS, ORDERS, Feed
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.merge import add_up, net
from tillhouse.session import run_concurrently
from tillhouse.sources import Sources
from tillhouse.storage import TableSpec, Warehouse
from tillhouse.storage.warehouse import STREAMING_SCHEMA
from tillhouse.streaming.batches import KeyedStateStore, MicroBatch, Pace, start

ORDER_HISTORY = TableSpec(STREAMING_SCHEMA, "live_order_history")
ORDER_COMPLETENESS = TableSpec(STREAMING_SCHEMA, "live_order_completeness")

_ORDER_LOADS_STATE = KeyedStateStore(
    "live_order_history_loads", ["order_id"], partial(ORDERS.pick, per=["loaded_at"])
)

TRACKED_COLUMNS = ("order_status", "shipped_at", "delivered_at", "returned_at")


def start_order_history(
    sources: Sources, warehouse: Warehouse, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain an SCD Type 2 history, with a version for each load that changed an order's status or fulfilment times.

    A late row can split or merge versions at any point in the past. The job therefore stores each order's state at
    every load and recomputes the full history of the orders in a batch. Only changed versions are written.
    """

    def apply_batch(raw_df: DataFrame, batch: MicroBatch) -> None:
        loads_update = batch.book(
            _ORDER_LOADS_STATE, _ORDER_LOADS_STATE.settle(ORDERS.clean(raw_df))
        )
        batch.merge(
            ORDER_HISTORY, build_order_versions(loads_update.after), ["order_id"]
        )

    return start(
        sources.stream(ORDERS.source, pace.files_per_batch),
        warehouse,
        ORDER_HISTORY,
        apply_batch,
        pace,
    )


def build_order_versions(loads_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from one cleaned row per order and load. Each window thus has one row per load."""
    order_window = Window.partitionBy("order_id").orderBy("loaded_at")
    state = struct(*TRACKED_COLUMNS)
    changed_df = loads_df.withColumn(
        "repeats", lag(state).over(order_window).eqNullSafe(state)
    ).where("NOT repeats")
    valid_from = col("loaded_at")
    valid_to = lead("loaded_at").over(order_window)
    return changed_df.select(
        "order_id",
        *TRACKED_COLUMNS,
        valid_from.alias("valid_from"),
        valid_to.alias("valid_to"),
    )


def start_order_completeness(
    sources: Sources, warehouse: Warehouse, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain the expected and received item counts for every order id in either feed.

    The two streams are unioned rather than joined: a stream-stream join cannot retract a match when an item moves to
    another order, and could emit an unmatched row only after a watermark.
    """

    def apply_batch(raw_df: DataFrame, batch: MicroBatch) -> None:
        def update_feed_state(feed: Feed) -> DataFrame:
            dedup_store = KeyedStateStore(
                f"{ORDER_COMPLETENESS.name}_{feed.source}", [feed.key], feed.pick
            )
            cleaned_df = feed.without_milestones().clean(
                raw_df.where(col("feed") == feed.source)
            )
            return batch.book(dedup_store, feed.pick(cleaned_df)).changes

        deltas_df = _compute_count_deltas(
            *run_concurrently(warehouse.spark, update_feed_state, (ORDERS, ITEMS))
        )
        batch.merge(
            ORDER_COMPLETENESS, deltas_df, ["order_id"], _merge_completeness_deltas
        )

    combined_df = union_by_name(
        sources.stream(feed.source, pace.files_per_batch)
        .drop(*MILESTONE_COLUMNS)
        .withColumn("feed", lit(feed.source))
        for feed in (ORDERS, ITEMS)
    )
    return start(combined_df, warehouse, ORDER_COMPLETENESS, apply_batch, pace)


def _compute_count_deltas(
    order_changes_df: DataFrame, item_changes_df: DataFrame
) -> DataFrame:
    """Compute per-order deltas for order rows, order rows with an item count, expected items and received items."""
    order_deltas_df = order_changes_df.selectExpr(
        "order_id",
        "weight AS orders",
        "if(item_count IS NULL, 0, weight) AS announcements",
        "weight * item_count AS announced_items",
    )
    item_deltas_df = item_changes_df.selectExpr(
        "order_id", "weight AS received_items"
    ).dropna(subset="order_id")
    return net(union_by_name([order_deltas_df, item_deltas_df]), ["order_id"])


def _merge_completeness_deltas(
    stored: DataFrame, differences: DataFrame, key: list[str]
) -> DataFrame:
    expected = col("announced_items")
    received = col("received_items")
    match_state = (
        when(col("orders") == 0, "no_order")
        .when(col("announcements") == 0, "unknown")
        .when(received < expected, "short")
        .when(received > expected, "over")
        .otherwise("complete")
    )
    return add_up(stored, differences, key).withColumns(
        {
            "announced_items": when(col("announcements") > 0, expected),
            "match_state": match_state,
        }
    )
