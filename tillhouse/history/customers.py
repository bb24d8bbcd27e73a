"""Customer location history reports. Each per-customer window partition has at most one row per extract."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lag, struct, when

from tillhouse.functions.text import normalize_text
from tillhouse.operators.versions import as_of


def location_at_order(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each staged order with the customer's location at order time and whether they have since moved."""
    location = col("place")
    current_location = F.max(when(col("valid_to").isNull(), location)).over(
        Window.partitionBy("user_id")
    )
    versions = _with_normalized_place(history).withColumn(
        "moved_since", location != current_location
    )
    return as_of(
        orders, versions, "user_id", "order_created_at", spread_by="order_id"
    ).select(
        "order_id",
        "user_id",
        "order_created_at",
        col("valid_from").isNotNull().alias("covered"),
        "place.*",
        "moved_since",
    )


def customer_moves(history: DataFrame) -> DataFrame:
    """Count moves and distinct customers by origin and destination country."""
    previous_location = lag("place").over(
        Window.partitionBy("user_id").orderBy("valid_from")
    )
    return (
        _with_normalized_place(history)
        .withColumn("before", previous_location)
        .where(col("before") != col("place"))
        .groupBy(
            col("before.country").alias("from_country"),
            col("place.country").alias("to_country"),
        )
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("customers"))
    )


def _with_normalized_place(history: DataFrame) -> DataFrame:
    """Return the history with a normalized ``place`` struct, so formatting changes do not count as moves.

    Struct comparison is null-safe for the fields inside the struct.
    """
    location = struct(
        *(
            expr(normalize_text(column)).alias(column)
            for column in ("city", "state", "country")
        )
    )
    return history.select(
        col("id").alias("user_id"), location.alias("place"), "valid_from", "valid_to"
    )
