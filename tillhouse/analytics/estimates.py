"""Sketch-based approximate distinct counts and quantiles, for reports where each item contributes to many groups.

Exact distinct counts are not additive, so each group would have to shuffle its own ids. Sketches are built once at
the finest grain and merged into coarser groups. The marts and metrics remain exact.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
)

from tillhouse.functions.money import total
from tillhouse.models.enriched import filter_revenue_items
from tillhouse.settings import ACTIVE_CUSTOMER_DAYS

# 2 ** 15 buckets per HyperLogLog sketch: at most 16 KiB, with a standard error of about 0.6%.
HLL_LG_CONFIG_K = 15

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def buyers_cube(
    items: DataFrame,
    dimensions: Sequence[str] = (
        "order_month",
        "product_category",
        "acquisition_channel",
    ),
) -> DataFrame:
    """Build a cube of items sold and approximate distinct buyers and orders over ``dimensions``.

    ``rollup_level`` is the grouping id: one bit is set per rolled-up dimension, with the first as the highest bit.
    """
    base_sketches = (
        filter_revenue_items(items)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("items"),
            _hll_sketch("user_id").alias("customers"),
            _hll_sketch("order_id").alias("orders"),
        )
    )
    cube = base_sketches.cube(*dimensions).agg(
        grouping_id().alias("rollup_level"),
        F.sum("items").alias("items_sold"),
        _hll_union_estimate("customers").alias("approx_customers"),
        _hll_union_estimate("orders").alias("approx_orders"),
    )
    return cube.select(
        "rollup_level", *dimensions, "items_sold", "approx_customers", "approx_orders"
    )


def rolling_active_customers(
    items: DataFrame,
    start_date: date,
    end_date: date,
    active_days: int = ACTIVE_CUSTOMER_DAYS,
) -> DataFrame:
    """Compute items sold and approximate distinct buyers over each date in the range and its prior ``active_days``."""
    daily_sketches = (
        filter_revenue_items(items)
        .where(
            col("order_date").between(date_sub(lit(start_date), active_days), end_date)
        )
        .groupBy("order_date")
        .agg(count("*").alias("items"), _hll_sketch("user_id").alias("customers"))
    )
    as_of_dates = sequence("order_date", date_add("order_date", active_days))
    rolling_totals = (
        daily_sketches.withColumn("as_of_date", explode(as_of_dates))
        .groupBy("as_of_date")
        .agg(
            F.sum("items").alias("items_sold"),
            _hll_union_estimate("customers").alias("approx_active_customers"),
        )
    )
    date_spine = items.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(date_add(lit(start_date), col("id").cast("int")).alias("as_of_date"))
    return date_spine.join(rolling_totals, "as_of_date", "left").fillna(0)


def order_value_quantiles(
    items: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the order count and approximate order value percentiles by month and channel."""
    group_columns = ("order_month", "acquisition_channel")
    priced_items = filter_revenue_items(items).dropna(subset=["order_id", "sale_price"])
    orders = priced_items.groupBy(*group_columns, "order_id").agg(
        total("sale_price").alias("value")
    )
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return orders.groupBy(*group_columns).agg(
        count("*").alias("order_count"),
        *(
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ),
    )


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, HLL_LG_CONFIG_K)


def _hll_union_estimate(sketch_column: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_column))
