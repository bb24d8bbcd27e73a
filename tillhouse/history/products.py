"""Product price, cost and category reports. Each per-product window partition has at most one row per extract."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    expr,
    lag,
    row_number,
    to_date,
    when,
)

from tillhouse.functions.money import round_to_cents, sum_if, sum_or_zero
from tillhouse.functions.text import normalize_text
from tillhouse.functions.times import timestamp_array_literal
from tillhouse.models.enriched import filter_revenue_items
from tillhouse.operators.versions import as_of
from tillhouse.storage.scratch import materialize

RESPONSE_WINDOW_DAYS = 28


def price_history(history: DataFrame, product_id: int | None = None) -> DataFrame:
    """Return numbered product versions, each with its list price change from the previous version.

    If ``product_id`` is given, return only that product, sorted by version.
    """
    price_change = col("retail_price") - lag("retail_price").over(_version_window())
    versions = history.select(
        "id",
        row_number().over(_version_window()).cast("bigint").alias("version_no"),
        "name",
        "cost",
        "retail_price",
        price_change.alias("price_change"),
        "valid_from",
        "valid_to",
    )
    return (
        versions
        if product_id is None
        else versions.where(col("id") == product_id).orderBy("version_no")
    )


def price_increases(history: DataFrame) -> DataFrame:
    """Return active products whose current version has a higher list price than the previous version."""
    return (
        history.withColumn(
            "previous_price", lag("retail_price").over(_version_window())
        )
        .where("valid_to IS NULL AND retail_price > previous_price")
        .selectExpr(
            "id",
            "name",
            "retail_price AS current_price",
            "previous_price",
            "valid_from AS increased_at",
        )
    )


def price_change_response(
    history: DataFrame,
    extract_times: Sequence[datetime],
    raw_products: DataFrame,
    items: DataFrame,
    today: date,
    window_days: int = RESPONSE_WINDOW_DAYS,
) -> DataFrame:
    """Return each list price change with the product's sales over ``window_days`` days before and after it.

    The before window ends the day before ``old_price_until`` and the after window starts on ``changed_at``; see
    :func:`price_changes`. Sales are null for an incomplete window, meaning one that starts before the earliest order
    date or includes ``today``.

    Items are pre-aggregated by product and day to avoid join skew from best-selling products.
    """
    changes = price_changes(history, extract_times, raw_products)
    daily_totals = items.groupBy("product_id", "order_date").agg(
        count_if("is_revenue_item").alias("items"),
        sum_if(col("is_revenue_item"), "sale_price").alias("revenue"),
    )
    sales = materialize(daily_totals)
    window_starts = {
        "before": date_sub(to_date("old_price_until"), window_days),
        "after": to_date("changed_at"),
    }
    in_window = {
        period: datediff("order_date", start).between(0, window_days - 1)
        for period, start in window_starts.items()
    }
    totals = (
        changes.join(
            sales,
            (col("product_id") == col("id"))
            & (in_window["before"] | in_window["after"]),
            "left",
        )
        .groupBy(*changes.columns)
        .agg(
            *(
                F.sum(when(in_window[period], col("items")).otherwise(0)).alias(
                    f"items_{period}"
                )
                for period in window_starts
            ),
            *(
                sum_or_zero(when(in_window[period], col("revenue"))).alias(
                    f"revenue_{period}"
                )
                for period in window_starts
            ),
        )
    )
    earliest_start = sales.agg(F.min("order_date")).scalar()
    latest_start = today - timedelta(days=window_days)
    return totals.withColumns(
        {
            f"{metric}_{period}": when(
                start.between(earliest_start, latest_start), col(f"{metric}_{period}")
            )
            for metric in ("items", "revenue")
            for period, start in window_starts.items()
        }
    )


def price_changes(
    history: DataFrame, extract_times: Sequence[datetime], raw_products: DataFrame
) -> DataFrame:
    """Return each list price change between extracts, timestamped as precisely as the sources allow.

    If a nightly load delivered the new price between two extracts, its load time is both ``old_price_until`` and
    ``changed_at``. Otherwise they are the last extract with the old price and the time the new price was first seen.
    The initial load also contains all older data, so it only shows when a price was first seen, not when it changed.
    """
    lag_columns = {
        "old_price": lag("retail_price").over(_version_window()),
        "old_end": lag("valid_to").over(_version_window()),
    }
    changes = (
        history.withColumns(lag_columns)
        .where("retail_price <> old_price")
        .withColumn(
            "old_seen_at",
            array_max(
                F.filter(
                    timestamp_array_literal(extract_times),
                    lambda time: time < col("old_end"),
                )
            ),
        )
        .selectExpr(
            "id", "old_price", "retail_price AS new_price", "old_seen_at", "valid_from"
        )
    )
    loads = raw_products.selectExpr(
        "id AS loaded_id", "retail_price AS loaded_price", "loaded_at"
    ).distinct()
    join_condition = "loaded_id = id AND loaded_price = new_price AND loaded_at > old_seen_at AND loaded_at <= valid_from"
    loads_by_change = changes.join(loads, expr(join_condition), "left").groupBy(
        *changes.columns
    )
    loaded_at = col("loaded_at")
    initial_load_at = raw_products.agg(F.min("loaded_at")).scalar()
    return loads_by_change.agg(F.min("loaded_at").alias("loaded_at")).select(
        "id",
        when(loaded_at > initial_load_at, loaded_at)
        .otherwise(col("old_seen_at"))
        .alias("old_price_until"),
        coalesce(loaded_at, "valid_from").alias("changed_at"),
        "old_price",
        "new_price",
    )


def cost_at_sale(history: DataFrame, items: DataFrame) -> DataFrame:
    """Return each sold item's margin using both the cost at order time and the current cost."""
    return _join_version_at_sale(
        history.withColumn("cost_at_sale", round_to_cents("cost")),
        items,
        "cost_at_sale",
    ).select(
        "order_item_id",
        "product_id",
        "item_created_at",
        "sale_price",
        "item_margin",
        col("valid_from").alias("version_from"),
        "cost_at_sale",
        round_to_cents(col("sale_price") - col("cost_at_sale")).alias("margin_at_sale"),
    )


def category_reclassification(history: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate sold items and revenue by the product's category at sale time and its current category."""
    return (
        _join_version_at_sale(
            history.withColumn("category_at_sale", expr(normalize_text("category"))),
            items,
            "category_at_sale",
        )
        .groupBy(
            col("valid_from").isNotNull().alias("covered"),
            "category_at_sale",
            col("product_category").alias("category_now"),
        )
        .agg(
            count("*").alias("item_count"),
            count_distinct("product_id").alias("product_count"),
            sum_or_zero("sale_price").alias("revenue"),
        )
    )


def _join_version_at_sale(
    history: DataFrame, items: DataFrame, attribute: str
) -> DataFrame:
    versions = history.select(
        col("id").alias("product_id"), attribute, "valid_from", "valid_to"
    )
    return as_of(
        filter_revenue_items(items),
        versions,
        "product_id",
        "item_created_at",
        spread_by="order_item_id",
    )


def _version_window() -> WindowSpec:
    return Window.partitionBy("id").orderBy("valid_from")
