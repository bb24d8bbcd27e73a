"""Predefined metric queries as of year-end 2025. Each takes a SparkSession and the source table directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from tillhouse.functions.times import GRAINS
from tillhouse.metrics.definitions import (
    CUSTOMER_MEASURES,
    ENTITIES,
    ITEM_MEASURES,
    METRICS,
    get_time_independent_metrics,
)
from tillhouse.metrics.request import (
    accumulate,
    break_down,
    metric_catalog,
    query_metrics,
)
from tillhouse.plans.tables import CUSTOMERS, ENRICHED, get_closing_run_tables

_GROWTH_METRICS = ("revenue", "prior_revenue", "revenue_mom_growth")


def metric_adhoc_request(
    spark: SparkSession,
    source_dir: str,
    metrics: Sequence[str] = tuple(METRICS),
    by: Sequence[str] = ("acquisition_channel",),
    grain: str | None = "month",
    where: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run an ad hoc metric request. Defaults to all twelve metrics by month and acquisition channel."""
    return query_metrics(
        get_closing_run_tables(spark, source_dir), metrics, by, grain, where
    )


def metric_catalog_by_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every time-independent metric by each categorical dimension of its table, in long format."""
    return metric_catalog(get_closing_run_tables(spark, source_dir))


def metric_by_entity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return item metrics for every order, customer and product with at least one item."""
    metrics = get_time_independent_metrics(ENRICHED)
    metrics_df = break_down(
        get_closing_run_tables(spark, source_dir), metrics, list(ENTITIES[ENRICHED])
    )
    return metrics_df.selectExpr(
        "dimension_name AS entity", "bigint(dimension_value) AS entity_id", *metrics
    )


def sem_measures_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return item measures by day."""
    return query_metrics(
        get_closing_run_tables(spark, source_dir), list(ITEM_MEASURES), by=["order_day"]
    )


def sem_measures_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return customer measures by status and age."""
    return query_metrics(
        get_closing_run_tables(spark, source_dir),
        list(CUSTOMER_MEASURES),
        by=["customer_status", "age"],
    )


def metric_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return grand totals for all time-independent metrics."""
    return query_metrics(
        get_closing_run_tables(spark, source_dir),
        get_time_independent_metrics(ENRICHED)
        + get_time_independent_metrics(CUSTOMERS),
    )


def metric_multi_by_brand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return item metrics by brand."""
    return query_metrics(
        get_closing_run_tables(spark, source_dir),
        get_time_independent_metrics(ENRICHED),
        by=["brand"],
    )


def metric_revenue_by_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return revenue and order count by day, week, month, quarter and year."""
    time_dimensions = [f"order_day__{grain}" for grain in GRAINS]
    return break_down(
        get_closing_run_tables(spark, source_dir),
        ["revenue", "orders"],
        time_dimensions,
    ).select(
        substring_index("dimension_name", "__", -1).alias("grain"),
        col("dimension_value").cast("date").alias("period_start"),
        "revenue",
        "orders",
    )


def metric_revenue_by_customer_status(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return revenue and item, order and buyer counts by current customer status."""
    metrics = ["item_count", "revenue", "orders", "customer_count"]
    metrics_df = query_metrics(
        get_closing_run_tables(spark, source_dir), metrics, by=["customer_status"]
    )
    return metrics_df.withColumnRenamed("customer_count", "customers")


def metric_channel_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sales and customer metrics by acquisition channel and country."""
    metrics = [
        "revenue",
        "orders",
        "return_rate",
        "active_customer_count",
        "customer_lifetime_value",
    ]
    return query_metrics(
        get_closing_run_tables(spark, source_dir),
        metrics,
        by=["acquisition_channel", "country"],
    )


def metric_revenue_by_month_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly revenue by acquisition channel."""
    return _query_monthly_metrics(
        spark, source_dir, ["revenue"], by=["acquisition_channel"]
    )


def metric_revenue_by_channel_category(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return revenue by acquisition channel and product category."""
    return query_metrics(
        get_closing_run_tables(spark, source_dir),
        ["revenue"],
        by=["acquisition_channel", "product_category"],
    )


def metric_return_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the return rate by product category."""
    return _query_return_rate(spark, source_dir, by=["product_category"])


def metric_return_rate_by_category_country_gender(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Compute the return rate by product category, customer country and gender."""
    return _query_return_rate(
        spark, source_dir, by=["product_category", "country", "gender"]
    )


def metric_return_rate_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the return rate for outerwear ordered by women in Germany in Q3 of any year."""
    where = {
        "gender": "Female",
        "country": "Germany",
        "product_category": "Outerwear",
        "order_day__quarter_of_year": 3,
    }
    return _query_return_rate(spark, source_dir, where=where)


def metric_active_customers_by_quarter(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return currently active and total customer counts for each first-order quarter cohort."""
    metrics = ["active_customer_count", "total_customers"]
    metrics_df = query_metrics(
        get_closing_run_tables(spark, source_dir),
        metrics,
        by=["first_order_date__quarter"],
    )
    return metrics_df.withColumnRenamed(
        "first_order_date__quarter", "first_order_quarter"
    )


def metric_mom_growth_by_month_channel(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return month-over-month revenue growth by acquisition channel."""
    return _query_monthly_metrics(
        spark, source_dir, _GROWTH_METRICS, by=["acquisition_channel"]
    )


def metric_mom_growth_one_channel(
    spark: SparkSession, source_dir: str, channel: str = "Email"
) -> DataFrame:
    """Return month-over-month revenue growth for a single acquisition channel."""
    return _query_monthly_metrics(
        spark, source_dir, _GROWTH_METRICS, where={"acquisition_channel": channel}
    )


def metric_year_to_date_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return year-to-date revenue, margin rate and return rate by acquisition channel as of each month-end."""
    metrics = ["revenue", "margin_rate", "return_rate"]
    metrics_df = accumulate(
        get_closing_run_tables(spark, source_dir),
        metrics,
        "month",
        by=["acquisition_channel"],
    )
    return metrics_df.withColumnRenamed("period_start", "order_month")


def _query_monthly_metrics(
    spark: SparkSession, source_dir: str, metrics: Sequence[str], **query_kwargs
) -> DataFrame:
    metrics_df = query_metrics(
        get_closing_run_tables(spark, source_dir),
        metrics,
        grain="month",
        **query_kwargs,
    )
    return metrics_df.withColumnRenamed("period_start", "order_month")


def _query_return_rate(
    spark: SparkSession, source_dir: str, **query_kwargs
) -> DataFrame:
    measure_aliases = {
        "total_items_returned": "returned_items",
        "total_non_cancelled_items": "non_cancelled_items",
    }
    metrics_df = query_metrics(
        get_closing_run_tables(spark, source_dir),
        [*measure_aliases, "return_rate"],
        **query_kwargs,
    )
    return metrics_df.withColumnsRenamed(measure_aliases)
