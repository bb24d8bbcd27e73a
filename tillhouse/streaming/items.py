"""Streaming jobs that read only the item feed: item staging and load monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from tillhouse.models.staging import ITEMS, STATUSES
from tillhouse.sources import Sources
from tillhouse.storage import TableSpec, Warehouse
from tillhouse.storage.warehouse import STREAMING_SCHEMA
from tillhouse.streaming.batches import MicroBatch, Pace, start

STAGED_ITEMS = TableSpec(STREAMING_SCHEMA, "live_order_items")
LOAD_MONITOR = TableSpec(STREAMING_SCHEMA, "live_load_monitor")

# Each task pre-aggregates its rows by day, so only partial aggregates reach the state store, regardless of feed size.
# With the session's shuffle partition count, a large cluster would commit thousands of state stores per micro-batch.
MONITOR_STATE_PARTITIONS = 2


def start_staged_items(
    sources: Sources, warehouse: Warehouse, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain one deduplicated row per item. Unlike a high-water mark load, this captures late rows and status changes.

    The table retains ``loaded_at`` so that later arrivals can be ranked against the existing rows.
    """

    def apply_batch(raw_df: DataFrame, batch: MicroBatch) -> None:
        batch.merge(
            STAGED_ITEMS,
            ITEMS.pick(ITEMS.clean(raw_df)),
            [ITEMS.key],
            ITEMS.keep_winners,
        )

    return start(
        sources.stream(ITEMS.source, pace.files_per_batch),
        warehouse,
        STAGED_ITEMS,
        apply_batch,
        pace,
    )


def start_load_monitor(
    sources: Sources, warehouse: Warehouse, pace: Pace = Pace()
) -> StreamingQuery:
    """Maintain the output of :func:`compute_load_metrics`. State is one row per day; only changed days are merged."""
    table = warehouse.table(LOAD_MONITOR)

    def apply_batch(changed_days_df: DataFrame, batch: MicroBatch) -> None:
        # The upsert is idempotent, and a replayed batch must be consumed for Spark to restore its state.
        table.publish(
            table.draft_merge(changed_days_df, ["load_date"]), batch_id=batch.id
        )

    isolated_session = sources.spark.newSession()
    isolated_session.conf.set("spark.sql.shuffle.partitions", MONITOR_STATE_PARTITIONS)
    metrics_df = compute_load_metrics(
        Sources(isolated_session, sources.folder).stream(
            ITEMS.source, pace.files_per_batch
        )
    )
    return start(
        metrics_df, warehouse, LOAD_MONITOR, apply_batch, pace, output_mode="update"
    )


def compute_load_metrics(raw_items_df: DataFrame) -> DataFrame:
    """Compute volume, data quality and freshness metrics per load date from streaming or batch raw items."""
    is_valid_status = col("item_status").isin(*STATUSES)
    is_incomplete = expr(
        "order_id IS NULL OR user_id IS NULL OR product_id IS NULL OR sale_price IS NULL"
    )
    return (
        ITEMS.clean(raw_items_df)
        .groupBy(col("loaded_at").cast("date").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            count_if(~is_valid_status.eqNullSafe(True)).alias("bad_status_rows"),
            count_if(is_incomplete).alias("incomplete_rows"),
            count_if(col("item_created_at") > col("loaded_at")).alias("future_rows"),
            F.max("item_created_at").alias("max_created_at"),
        )
    )
