"""Order fulfilment and return reports. Each per-order window partition has at most one row per extract."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
)

from tillhouse.functions.money import percent
from tillhouse.functions.text import normalize_text
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    timestamp_literal,
    timestamp_array_literal,
    seconds_between,
    full_days_between,
)
from tillhouse.models.staging import STATUSES

STUCK_AFTER_DAYS = 7

# The history stores raw source values, so the status is normalized on read.
_NORMALIZED_STATUS = normalize_text("status", STATUSES)


def find_hard_deletes(history: DataFrame) -> DataFrame:
    """Return one row per hard delete in the source, with the order's last status and when it reappeared, if ever."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("order_id").orderBy("valid_from")
    )
    return history.select(
        "order_id",
        col("valid_to").alias("deleted_at"),
        col("status").alias("last_status"),
        next_valid_from.alias("reappeared_at"),
    ).where("deleted_at IS DISTINCT FROM reappeared_at")


def fulfilment_days(history: DataFrame) -> DataFrame:
    """Compute the average full days from order creation to shipment and to delivery, excluding deleted orders."""
    days_to_ship, days_to_deliver = (
        full_days_between(col("created_at"), col(end))
        for end in ("shipped_at", "delivered_at")
    )
    return _open(history).agg(
        count(days_to_ship).alias("shipped_orders"),
        avg(days_to_ship).alias("avg_days_to_ship"),
        count(days_to_deliver).alias("delivered_orders"),
        avg(days_to_deliver).alias("avg_days_to_deliver"),
    )


def find_stuck_orders(
    history: DataFrame, now: datetime, threshold_days: int = STUCK_AFTER_DAYS
) -> DataFrame:
    """Return orders still in Processing more than ``threshold_days`` full days after creation."""
    days_waiting = full_days_between(col("created_at"), timestamp_literal(now))
    return (
        _open(history)
        .where(
            (expr(_NORMALIZED_STATUS) == "Processing") & (days_waiting > threshold_days)
        )
        .select(
            "order_id", "created_at", "updated_at", days_waiting.alias("days_waiting")
        )
    )


def return_lag(history: DataFrame) -> DataFrame:
    """Count returned orders by full days from delivery to return, with the cumulative percentage."""
    lags = (
        _open(history)
        .select(
            full_days_between(col("delivered_at"), col("returned_at")).alias("lag_days")
        )
        .dropna()
    )
    histogram = lags.groupBy("lag_days").agg(count("*").alias("order_count"))
    # These unpartitioned windows stay small: one row per distinct lag.
    cumulative_count, total_count = (
        F.sum("order_count").over(window)
        for window in (Window.orderBy("lag_days"), Window.partitionBy())
    )
    return histogram.withColumn(
        "cumulative_pct", percent(cumulative_count, total_count)
    )


def time_in_status(history: DataFrame) -> DataFrame:
    """Compute how long orders spent in a status before the next one, for each status transition.

    A status period may span several versions, since a change to a timestamp or to the status's casing also creates a
    version. Periods that are still open, or that ended with a hard delete, are excluded.
    """
    version_window = Window.partitionBy("order_id").orderBy("valid_from")
    versions = history.withColumn("status", expr(_NORMALIZED_STATUS)).withColumns(
        {
            "follows_directly": lag("valid_to")
            .over(version_window)
            .eqNullSafe(col("valid_from")),
            "same_status": lag("status").over(version_window).eqNullSafe(col("status")),
        }
    )
    period_starts = versions.where("NOT (follows_directly AND same_status)")
    transitions = period_starts.select(
        lag("status").over(version_window).alias("status"),
        col("status").alias("next_status"),
        seconds_between(
            lag("valid_from").over(version_window), col("valid_from")
        ).alias("seconds"),
        "follows_directly",
    ).where("follows_directly")
    return transitions.groupBy("status", "next_status").agg(
        count("*").alias("spells"),
        (F.sum("seconds").cast("double") / count("*") / SECONDS_PER_DAY).alias(
            "avg_days"
        ),
        (F.max("seconds").cast("double") / SECONDS_PER_DAY).alias("max_days"),
    )


def order_backlog(history: DataFrame, extract_times: Sequence[datetime]) -> DataFrame:
    """Count orders by status as of each extract time, including extracts with no changes."""
    interval_counts = history.groupBy(
        expr(_NORMALIZED_STATUS).alias("status"), "valid_from", "valid_to"
    ).agg(count("*").alias("orders"))
    # Pre-aggregating limits the input of the explode to one row per status and pair of extracts.
    times_in_interval = F.filter(
        timestamp_array_literal(extract_times),
        lambda time: (time >= col("valid_from"))
        & coalesce(time < col("valid_to"), lit(True)),
    )
    as_of_counts = interval_counts.withColumn("as_of", explode(times_in_interval))
    return as_of_counts.groupBy("as_of", "status").agg(
        F.sum("orders").alias("order_count")
    )


def _open(history: DataFrame) -> DataFrame:
    return history.where("valid_to IS NULL")
