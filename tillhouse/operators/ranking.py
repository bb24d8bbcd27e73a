"""Exact global row numbering without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tillhouse.storage.scratch import materialize


def with_global_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add the 1-based global row number as ``position`` and the total row count as ``positions``.

    A distributed sort range-partitions the rows. Each row number is the row's index within its partition plus the row
    count of all preceding partitions. ``order_by`` should end in a unique column, so that many rows with the same
    value can be split across partitions.
    """
    # Range boundaries are sampled and vary between evaluations, so materialize the result before reading it twice.
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    # One row per shuffle partition, which keeps both the unpartitioned windows and the broadcast small.
    partition_sizes = sorted_df.groupBy("_range").agg(
        count("*").alias("size"), F.max("_place").alias("last_place")
    )
    offsets = partition_sizes.select(
        "_range",
        (F.sum("size").over(Window.orderBy("_range")) - col("last_place")).alias(
            "_offset"
        ),
        F.sum("size").over(Window.partitionBy()).alias("positions"),
    )
    row_number = col("_place") + col("_offset")
    return sorted_df.join(broadcast(offsets), "_range").select(
        *df.columns, row_number.alias("position"), "positions"
    )
