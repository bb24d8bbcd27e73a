"""Forecast daily revenue per category as the recent level plus a linear trend, times a day-of-week seasonal factor."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    pmod,
    regr_slope,
    sequence,
    try_divide,
    when,
)

from tillhouse.functions.money import total, sum_or_zero
from tillhouse.models.enriched import filter_revenue_items
from tillhouse.operators.frames import union_by_name
from tillhouse.storage.scratch import materialize

HORIZON_DAYS = 28

# Trend and seasonality are fitted on the full history. The trend line is anchored at the mean of this trailing window.
LEVEL_WINDOW_DAYS = 28

# Seasonal factors are shrunk toward 1 with this many pseudo-observations, which stabilizes new and small categories.
BASELINE_WEEKS = 4


def revenue_forecast(
    items: DataFrame, start: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return daily forecast and actual revenue from ``start`` onward, for each category with sales before that date.

    Items are pre-aggregated by category and day, so each category's window partition has one row per day.
    """
    day = col("day")
    sales = materialize(
        filter_revenue_items(items)
        .where("order_date IS NOT NULL")
        .groupBy("product_category", datediff("order_date", lit(start)).alias("day"))
        .agg(total("sale_price").alias("revenue"))
    )
    # Build a date spine from each category's first sale, so days without sales count as zero-revenue observations.
    date_spine = (
        sales.where(day < 0)
        .groupBy("product_category")
        .agg(F.min(day).alias("first_day"))
        .withColumn("day", explode(sequence("first_day", lit(horizon_days - 1))))
    )
    daily_revenue = (
        union_by_name([date_spine, sales])
        .groupBy("product_category", "day")
        .agg(
            sum_or_zero("revenue").alias("actual_revenue"),
            count("first_day").alias("on_calendar"),
        )
        .where("on_calendar > 0")
    )

    category_window = Window.partitionBy("product_category")
    weekday_window = Window.partitionBy("product_category", pmod(day, 7))
    observed_revenue = when(day < 0, col("actual_revenue").cast("double"))
    normalized_weekday_total = try_divide(
        F.sum(observed_revenue).over(weekday_window),
        avg(observed_revenue).over(category_window),
    )
    seasonal_factor = (normalized_weekday_total + BASELINE_WEEKS) / (
        count(observed_revenue).over(weekday_window) + BASELINE_WEEKS
    )
    with_seasonality = daily_revenue.withColumn(
        "factor", when(seasonal_factor > 0, seasonal_factor).otherwise(1.0)
    )

    def trailing_mean(value: Column) -> Column:
        return avg(when(day.between(-LEVEL_WINDOW_DAYS, -1), value)).over(
            category_window
        )

    # Use a ratio of means: a mean of daily ratios would overestimate the level when the weekday factors differ.
    level = trailing_mean(observed_revenue) / trailing_mean(col("factor"))
    anchor_day = trailing_mean(day)
    trend = coalesce(
        regr_slope(observed_revenue / col("factor"), day).over(category_window),
        lit(0.0),
    )
    return with_seasonality.select(
        "product_category",
        date_add(lit(start), day).alias("forecast_date"),
        "actual_revenue",
        greatest((level + trend * (day - anchor_day)) * col("factor"), lit(0.0)).alias(
            "forecast_revenue"
        ),
    ).where(col("forecast_date") >= start)


def assess(forecast: DataFrame) -> DataFrame:
    """Return one row with the summed absolute error of the daily shop totals and its ratio to actual revenue (WAPE)."""
    daily_totals = forecast.groupBy("forecast_date").agg(
        F.sum("actual_revenue").alias("actual"),
        F.sum("forecast_revenue").alias("forecast"),
    )
    absolute_error = F.sum(F.abs(col("forecast") - col("actual")))
    return daily_totals.agg(
        count("*").alias("days"),
        absolute_error.alias("absolute_error"),
        try_divide(absolute_error, F.sum("actual")).alias("relative_error"),
    )
