"""Customer analytics: lifetime value, cohort retention, status transitions and conversion."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    expr,
    first,
    lit,
    row_number,
    sequence,
    to_date,
    when,
)

from tillhouse.functions.money import percent, ratio, total, sum_or_zero
from tillhouse.functions.times import calendar_months_between, month_starts
from tillhouse.models.enriched import filter_revenue_items
from tillhouse.models.marts import customer_status
from tillhouse.operators.ranking import with_global_row_number
from tillhouse.settings import ACTIVE_CUSTOMER_DAYS

CONVERSION_HORIZON_DAYS = (7, 30, 90, 365)


def top_customers(customers: DataFrame, count: int = 100) -> DataFrame:
    """Return the top ``count`` customers in the customer mart by lifetime value, breaking ties by lowest user id."""
    sort_order = [desc("lifetime_value"), asc("user_id")]
    # orderBy + limit runs as a per-partition top-N, so the unpartitioned window sees at most `count` rows.
    top_n = customers.orderBy(*sort_order).limit(count)
    return top_n.select(
        row_number()
        .over(Window.orderBy(*sort_order))
        .cast("bigint")
        .alias("value_rank"),
        "user_id",
        "acquisition_channel",
        "country",
        "total_orders",
        "lifetime_value",
        "lifetime_margin",
        "customer_status",
    )


def value_deciles(customers: DataFrame) -> DataFrame:
    """Bucket buyers into exact lifetime value deciles, highest first, with each decile's share of total value."""
    customer_values = customers.select("user_id", "lifetime_value", "customer_status")
    buyers = customer_values.where("customer_status <> 'never_ordered'")
    deciles = (
        with_global_row_number(buyers, [desc("lifetime_value"), asc("user_id")])
        .groupBy(expr("1 + 10 * (position - 1) DIV positions").alias("decile"))
        .agg(
            F.count("*").alias("customers"),
            count_if(col("customer_status") == "active").alias("active_customers"),
            F.min("lifetime_value").alias("min_value"),
            F.max("lifetime_value").alias("max_value"),
            total("lifetime_value").alias("total_value"),
        )
    )
    grand_total = F.sum("total_value").over(Window.partitionBy())
    return deciles.withColumn("value_share_pct", percent("total_value", grand_total))


def cohort_retention(items: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative revenue per customer for each first-purchase month cohort.

    Items are pre-aggregated by customer and month, so each window partition has at most one row per calendar month.
    """
    dated_items = filter_revenue_items(items).where("order_month IS NOT NULL")
    customer_months = dated_items.groupBy("user_id", "order_month").agg(
        total("sale_price").alias("spent")
    )
    cohort_activity = (
        customer_months.withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            calendar_months_between(col("cohort_month"), col("order_month")).alias(
                "months_since"
            ),
        )
        .agg(F.count("*").alias("buyers"), sum_or_zero("spent").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("buyers").over(cohort_window)
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "buyers",
        percent("buyers", cohort_size).alias("retention_pct"),
        "revenue",
        ratio(F.sum("revenue").over(cohort_window), cohort_size).alias(
            "value_per_customer"
        ),
    )


def status_by_month(
    items: DataFrame,
    users: DataFrame,
    last: date,
    months: int = 24,
    active_days: int = ACTIVE_CUSTOMER_DAYS,
) -> DataFrame:
    """Count month-over-month customer status transitions as of the first day of each month up to ``last``.

    Status is based on purchases before the as-of date. Customers not yet registered a month earlier have the previous
    status ``new``. Items are scanned once: a single aggregation finds each customer's latest purchase before each date.
    """
    dates = month_starts(last, months + 1)
    last_order_sql = ", ".join(
        f"max(order_date) FILTER (WHERE order_date < DATE '{day}')" for day in dates
    )
    purchases = (
        filter_revenue_items(items)
        .groupBy("user_id")
        .agg(expr(f"array({last_order_sql})").alias("latest_before"))
    )
    as_of_dates = lit(dates)

    def status_at(index: Column) -> Column:
        as_of_date = as_of_dates[index]
        last_order_date = col("latest_before")[index]
        status = customer_status(
            last_order_date.isNotNull(),
            last_order_date,
            date_sub(as_of_date, active_days),
        )
        return when(col("user_created_at").cast("date") >= as_of_date, "new").otherwise(
            status
        )

    month_index = col("month")
    return (
        users.join(purchases, "user_id", "left")
        .withColumn("month", explode(sequence(lit(1), lit(months))))
        .groupBy(
            as_of_dates[month_index].alias("as_of_date"),
            status_at(month_index - 1).alias("previous_status"),
            status_at(month_index).alias("customer_status"),
        )
        .agg(F.count("*").alias("customers"))
        .where("customer_status <> 'new'")
    )


def conversion_maturity(
    customers: DataFrame,
    users: DataFrame,
    as_of_date: date,
    horizon_days: Sequence[int] = CONVERSION_HORIZON_DAYS,
) -> DataFrame:
    """Compute each channel's conversion rate within ``horizon_days`` of registration.

    Only customers whose horizon has fully elapsed are included. The channel mart's overall conversion rate is biased
    toward older channels, whose customers have had longer to buy. ``customers`` is the customer mart and ``users`` is
    the staging table.
    """
    horizon_end = date_add(to_date("user_created_at"), col("horizon_days").cast("int"))
    mature_count = F.count("*")
    converted_count = count_if(col("first_order_date") <= horizon_end)
    return (
        customers.join(users.select("user_id", "user_created_at"), "user_id")
        .withColumn(
            "horizon_days", explode(lit(list(horizon_days)).cast("array<bigint>"))
        )
        .where(horizon_end < as_of_date)
        .groupBy("acquisition_channel", "horizon_days")
        .agg(
            mature_count.alias("mature_customers"),
            converted_count.alias("converted_customers"),
            percent(converted_count, mature_count).alias("conversion_rate_pct"),
        )
    )
