"""The order item fact table that feeds every mart, metric and report."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.times import timestamp_literal
from tillhouse.models.staging import WRITTEN_AT_COLUMN
from tillhouse.operators.lookup import join_dimensions, estimate_num_tasks

PRODUCT_COLUMNS = (
    "product_name",
    "product_category",
    "brand",
    "department",
    "cost",
    "retail_price",
)
USER_COLUMNS = (
    "acquisition_channel",
    "country",
    "city",
    "state",
    "gender",
    "age",
    "user_created_at",
)

# Target input size per task, about 500,000 stored items. Each task sorts its rows by month before writing.
ITEM_BYTES_PER_TASK = 12 * 2**20

# Single source of truth for an item's dates, margin and status flags. Items count as revenue unless cancelled or
# returned, so an unknown status counts as revenue until it is classified here. A null status makes all three flags null.
DERIVED_COLUMNS = {
    "order_month": "trunc(to_date(item_created_at), 'month')",
    "order_date": "to_date(item_created_at)",
    "item_margin": f"(sale_price - cost)::{MONEY_TYPE}",
    "is_revenue_item": "item_status NOT IN ('Cancelled', 'Returned')",
    "is_returned": "item_status = 'Returned'",
    "is_cancelled": "item_status = 'Cancelled'",
}


def enrich(
    items_df: DataFrame, products_df: DataFrame, users_df: DataFrame, run_at: datetime
) -> DataFrame:
    """Inner join staged items to their product and user attributes and add the derived columns."""
    items_df = items_df.drop(
        "shipped_at", "delivered_at", "loaded_at", WRITTEN_AT_COLUMN
    )
    # Join users first: that join is more likely to shuffle, which is cheaper before product names widen the rows.
    dimensions = {
        "user_id": users_df.selectExpr("user_id", *USER_COLUMNS),
        "product_id": products_df.selectExpr("product_id", *PRODUCT_COLUMNS),
    }
    derived_exprs = (f"{sql} AS {name}" for name, sql in DERIVED_COLUMNS.items())
    return (
        join_dimensions(
            items_df,
            dimensions,
            spread_by="order_item_id",
            tasks=estimate_num_tasks(items_df, ITEM_BYTES_PER_TASK),
        )
        .selectExpr(*items_df.columns, *PRODUCT_COLUMNS, *USER_COLUMNS, *derived_exprs)
        .withColumn(WRITTEN_AT_COLUMN, timestamp_literal(run_at))
    )


def filter_revenue_items(items_df: DataFrame) -> DataFrame:
    """Return the enriched items that count as revenue."""
    return items_df.where("is_revenue_item")
