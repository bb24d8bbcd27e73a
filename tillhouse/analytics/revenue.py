"""Revenue and return audits: reconciliation, status mismatches, late-arriving data, restatements and discounts."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    make_dt_interval,
    to_date,
    trunc,
    when,
)

from tillhouse.functions.money import (
    round_to_cents,
    percent,
    total,
    sum_if,
    sum_or_zero,
)
from tillhouse.functions.times import timestamp_literal, full_days_between
from tillhouse.models.enriched import DERIVED_COLUMNS
from tillhouse.models.staging import ITEMS
from tillhouse.operators.frames import labels, union_by_name
from tillhouse.operators.lookup import join_dimensions
from tillhouse.operators.merge import net
from tillhouse.operators.versions import as_of

ITEM_OUTCOMES = (
    "superseded",
    "no_product",
    "no_user",
    "no_status",
    "cancelled",
    "returned",
    "revenue",
)

RETURN_HORIZON_DAYS = (7, 14, 30, 60, 90)


def revenue_bridge(
    raw_items: DataFrame, items: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Reconcile raw item counts and amounts, assigning each row the first matching outcome in :data:`ITEM_OUTCOMES`.

    ``items``, ``products`` and ``users`` are the staging tables. Superseded totals are computed as raw totals minus
    staged totals, which avoids ranking or shuffling the raw rows.
    """
    dimensions = {
        "user_id": users.select("user_id", lit(True).alias("has_user")),
        "product_id": products.select("product_id", lit(True).alias("has_product")),
    }
    outcome = (
        when(col("has_product").isNull(), "no_product")
        .when(col("has_user").isNull(), "no_user")
        .when(expr(DERIVED_COLUMNS["is_cancelled"]), "cancelled")
        .when(expr(DERIVED_COLUMNS["is_returned"]), "returned")
        .when(expr(DERIVED_COLUMNS["is_revenue_item"]), "revenue")
        .otherwise("no_status")
    )
    aggregates = count("*").alias("row_count"), total("sale_price").alias("amount")
    staged_totals = (
        join_dimensions(items, dimensions, spread_by="order_item_id", how="left")
        .groupBy(outcome.alias("kept_as"))
        .agg(*aggregates)
    )
    partial_totals = [
        labels(
            items.sparkSession,
            ({"outcome": name} for name in ITEM_OUTCOMES),
            "outcome string",
        ),
        raw_items.agg(lit("superseded").alias("outcome"), *aggregates),
        staged_totals.selectExpr(
            "stack(2, kept_as, row_count, amount, 'superseded', -row_count, -amount) AS (outcome, row_count, amount)"
        ),
    ]
    return (
        union_by_name(partial_totals)
        .groupBy("outcome")
        .agg(
            coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
            sum_or_zero("amount").alias("amount"),
        )
    )


def status_matrix(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Cross-tabulate staged item counts and amounts by item status and order status.

    Off-diagonal cells show what a report would misclassify by filtering on order status. Items are pre-aggregated by
    order and status, so very large orders and null order ids do not skew the join.
    """
    order_totals = items.groupBy("order_id", "item_status").agg(
        count("*").alias("item_count"), total("sale_price").alias("amount")
    )
    return (
        order_totals.join(
            orders.select("order_id", "order_status", lit(True).alias("found")),
            "order_id",
            "left",
        )
        .groupBy(
            col("found").isNotNull().alias("order_known"), "order_status", "item_status"
        )
        .agg(
            F.sum("item_count").alias("item_count"),
            count("order_id").alias("order_count"),
            sum_or_zero("amount").alias("amount"),
        )
    )


def return_rate_maturity(
    items: DataFrame,
    as_of_time: datetime,
    horizon_days: Sequence[int] = RETURN_HORIZON_DAYS,
) -> DataFrame:
    """Compute each month's return rate within ``horizon_days`` of ordering, for items whose horizon has elapsed.

    The overall return rate understates recent months, whose returns are still pending. A fixed horizon makes months
    comparable.
    """
    horizon_end = col("item_created_at") + make_dt_interval(
        col("horizon_days").cast("int")
    )
    mature_count = count("*")
    returned_count = count_if(col("is_returned") & (col("returned_at") <= horizon_end))
    return (
        items.where(~col("is_cancelled"))
        .withColumn(
            "horizon_days", explode(lit(list(horizon_days)).cast("array<bigint>"))
        )
        .where(horizon_end <= timestamp_literal(as_of_time))
        .groupBy("order_month", "horizon_days")
        .agg(
            mature_count.alias("mature_items"),
            returned_count.alias("returned_items"),
            percent(returned_count, mature_count).alias("return_rate"),
        )
    )


def late_arrivals(raw_items: DataFrame) -> DataFrame:
    """Build a histogram of full days between item creation and the first load of its current version.

    Use it to size the lookback window: ``cumulative_pct`` is the share of those versions that a nightly load with a
    ``lag_days`` lookback would capture. Redelivery of an unchanged row does not count as a late arrival. The initial
    load is excluded because it backfilled all older rows at once.
    """
    initial_load_time = raw_items.agg(F.min("loaded_at")).scalar()
    cleaned_items = ITEMS.clean(raw_items)
    item_versions = cleaned_items.groupBy(*cleaned_items.drop("loaded_at").columns).agg(
        F.max("loaded_at").alias("loaded_at"), F.min("loaded_at").alias("arrived_at")
    )
    histogram = (
        ITEMS.pick(item_versions)
        .where(
            (col("arrived_at") > initial_load_time) & col("item_created_at").isNotNull()
        )
        .groupBy(
            full_days_between(col("item_created_at"), col("arrived_at")).alias(
                "lag_days"
            )
        )
        .agg(count("*").alias("item_count"), sum_or_zero("sale_price").alias("amount"))
    )
    # Unpartitioned windows are safe here: the histogram has only one row per lag_days value.
    running_total, grand_total = (
        F.sum("item_count").over(window)
        for window in (Window.orderBy("lag_days"), Window.partitionBy())
    )
    return histogram.withColumn("cumulative_pct", percent(running_total, grand_total))


def revenue_restatements(
    raw_items: DataFrame, products: DataFrame, users: DataFrame
) -> DataFrame:
    """Compute the revenue change and resulting reported revenue for each order month and load month.

    This explains why two reports for the same month can differ: late-arriving items increase revenue and returns
    reduce it. ``products`` and ``users`` are the current staging tables, so the final figure for each order month
    matches the mart.
    """
    cleaned_items = ITEMS.without_milestones().clean(raw_items)
    monthly_versions = ITEMS.pick(
        cleaned_items.withColumn("load_month", trunc(to_date("loaded_at"), "month")),
        per=["load_month"],
    )
    # Each window partition has one row per load month. A later load supersedes the current version unless it has an
    # earlier creation time.
    item_window = Window.partitionBy(ITEMS.key).orderBy("load_month")
    effective_versions = (
        monthly_versions.withColumn(
            "newest", F.max("item_created_at").over(item_window)
        )
        .where("item_created_at <=> newest")
        .withColumn("until", lead("load_month").over(item_window))
    )
    dimensions = {
        "user_id": users.select("user_id"),
        "product_id": products.select("product_id"),
    }
    deltas = join_dimensions(
        effective_versions.where(DERIVED_COLUMNS["is_revenue_item"]),
        dimensions,
        spread_by=ITEMS.key,
    ).selectExpr(
        f"{DERIVED_COLUMNS['order_month']} AS order_month",
        "stack(2, load_month, 1L, sale_price, until, -1L, -sale_price) AS (load_month, item_change, revenue_change)",
    )
    net_changes = net(
        deltas.where("load_month IS NOT NULL"), ["order_month", "load_month"]
    )
    reported_revenue = F.sum("revenue_change").over(
        Window.partitionBy("order_month").orderBy("load_month")
    )
    return net_changes.withColumn("reported_revenue", round_to_cents(reported_revenue))


def discount_bands(items: DataFrame, product_history: DataFrame) -> DataFrame:
    """Compute revenue, discount, margin and return rate by category and 10% discount band.

    An as-of join selects the list price in effect at the time of sale, so later price increases do not appear as
    discounts. ``discount_from_pct`` is the band's lower bound, or null for items sold above list price. Items with no
    positive list price at that time are grouped under ``covered = false``, with a null band and discount. Cancelled
    items and items without a positive sale price are excluded; amounts include only revenue (non-returned) items.
    """
    prices = product_history.select(
        col("id").alias("product_id"),
        round_to_cents("retail_price").alias("list_price"),
        "valid_from",
        "valid_to",
    ).where("list_price > 0")
    paid_items = items.where("NOT is_cancelled AND sale_price > 0")
    band_sql = "if(sale_price <= list_price, 10 * (10 * (list_price - sale_price) DIV list_price), NULL)"
    has_list_price = col("list_price").isNotNull()
    is_revenue_item = col("is_revenue_item")
    item_count = count("*")
    return (
        as_of(
            paid_items,
            prices,
            "product_id",
            "item_created_at",
            spread_by="order_item_id",
        )
        .withColumns(
            {
                "covered": has_list_price,
                "discount": col("list_price") - col("sale_price"),
            }
        )
        .groupBy(
            "product_category", "covered", expr(band_sql).alias("discount_from_pct")
        )
        .agg(
            item_count.alias("item_count"),
            percent(count_if("is_returned"), item_count).alias("return_rate"),
            sum_if(is_revenue_item, "sale_price").alias("revenue"),
            when(col("covered"), sum_if(is_revenue_item, "discount")).alias("discount"),
            sum_if(is_revenue_item, "item_margin").alias("gross_margin"),
        )
    )
