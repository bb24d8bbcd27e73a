"""The four marts: revenue by month, by channel, by category and by customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    when,
)

from tillhouse.functions.money import (
    round_to_cents,
    percent,
    ratio,
    total,
    sum_if,
    sum_or_zero,
)
from tillhouse.models.enriched import filter_revenue_items
from tillhouse.settings import Run

CUSTOMER_STATUSES = ("active", "lapsed", "never_ordered")


def order_performance(items_df: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and margin by month, with the revenue change from the previous month that had sales."""
    monthly_df = (
        filter_revenue_items(items_df)
        .groupBy("order_month")
        .agg(
            count_distinct("order_id").alias("order_count"),
            count("*").alias("item_count"),
            total("sale_price").alias("gross_revenue"),
            total("item_margin").alias("gross_margin"),
        )
    )
    # An unpartitioned window is safe here: it has one row per calendar month, regardless of item volume.
    previous_revenue = lag("gross_revenue").over(Window.orderBy("order_month"))
    revenue_change = col("gross_revenue") - previous_revenue
    return monthly_df.select(
        "*",
        ratio("gross_revenue", "order_count").alias("avg_order_value"),
        percent("gross_margin", "gross_revenue").alias("margin_pct"),
        round_to_cents(revenue_change).alias("revenue_mom_change"),
        percent(revenue_change, previous_revenue).alias("revenue_mom_pct_change"),
    )


def customer_acquisition(customers_df: DataFrame) -> DataFrame:
    """Registrations, conversion, revenue and margin per channel, from the rows of :func:`customer_lifetime_value`.

    A customer's channel is the one they registered by.
    """
    registered_count = count("*")
    buyer_count = count_if(col("total_orders") > 0)
    order_count = coalesce(F.sum("total_orders"), lit(0))
    revenue = sum_or_zero("lifetime_value")
    return customers_df.groupBy("acquisition_channel").agg(
        registered_count.alias("registered_customers"),
        buyer_count.alias("purchasing_customers"),
        percent(buyer_count, registered_count).alias("conversion_rate_pct"),
        order_count.alias("total_orders"),
        revenue.alias("total_revenue"),
        sum_or_zero("lifetime_margin").alias("total_margin"),
        ratio(revenue, buyer_count).alias("revenue_per_buyer"),
        ratio(revenue, order_count).alias("avg_order_value"),
    )


def product_category_returns(items_df: DataFrame) -> DataFrame:
    """Compute return rate and returned revenue per category. Cancelled items never shipped, so they are excluded."""
    is_returned = col("is_returned")
    fulfilled_count = count("*")
    returned_count = count_if(is_returned)
    net_revenue = sum_if(~is_returned, "sale_price")
    return (
        items_df.where(~col("is_cancelled"))
        .groupBy("product_category")
        .agg(
            fulfilled_count.alias("fulfilled_items"),
            returned_count.alias("returned_items"),
            percent(returned_count, fulfilled_count).alias("return_rate_pct"),
            total("sale_price").alias("gross_revenue"),
            sum_if(is_returned, "sale_price").alias("returned_revenue"),
            net_revenue.alias("net_revenue"),
            percent(sum_if(~is_returned, "item_margin"), net_revenue).alias(
                "net_margin_pct"
            ),
        )
    )


def customer_lifetime_value(
    items_df: DataFrame, users_df: DataFrame, run: Run
) -> DataFrame:
    """Compute lifetime value, tenure and status for every registered customer as of the run date."""
    return build_customer_mart(users_df, aggregate_customer_purchases(items_df), run)


def aggregate_customer_purchases(items_df: DataFrame) -> DataFrame:
    """Aggregate revenue items by customer. Customers with no revenue items are omitted.

    Spark computes the distinct order count by first grouping on customer and order. This spreads a heavily skewed
    customer across all tasks, so only partial aggregates are shuffled to a single task.
    """
    return (
        filter_revenue_items(items_df)
        .groupBy("user_id")
        .agg(
            count_distinct("order_id").alias("orders"),
            count("*").alias("items"),
            count("sale_price").alias("priced_items"),
            total("sale_price").alias("revenue"),
            total("item_margin").alias("margin"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def build_customer_mart(
    users_df: DataFrame, purchases_df: DataFrame, run: Run
) -> DataFrame:
    """Build the customer mart from staged users and totals with the schema of :func:`aggregate_customer_purchases`."""
    zero = lit(0)
    status = customer_status(
        col("items").isNotNull(), col("last_order_date"), lit(run.active_since)
    )
    return users_df.join(purchases_df, "user_id", "left").select(
        "user_id",
        "acquisition_channel",
        "country",
        "gender",
        "age",
        coalesce("orders", zero).alias("total_orders"),
        coalesce("items", zero).alias("total_items"),
        round_to_cents(coalesce("revenue", zero)).alias("lifetime_value"),
        round_to_cents(coalesce("margin", zero)).alias("lifetime_margin"),
        round_to_cents(coalesce(ratio("revenue", "priced_items"), zero)).alias(
            "avg_item_value"
        ),
        "first_order_date",
        "last_order_date",
        datediff(lit(run.day), "first_order_date")
        .cast("bigint")
        .alias("customer_tenure_days"),
        status.alias("customer_status"),
    )


def customer_status(
    has_purchased: Column, last_order_date: Column, active_since: Column
) -> Column:
    """Classify a customer as one of :data:`CUSTOMER_STATUSES`. A buyer whose order dates are all null is lapsed."""
    return (
        when(last_order_date >= active_since, "active")
        .when(has_purchased, "lapsed")
        .otherwise("never_ordered")
    )
