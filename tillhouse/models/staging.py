"""Staging: clean each raw table and deduplicate by key. Rows with invalid values are kept for the checks to report."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame

from tillhouse.functions.money import MONEY_TYPE
from tillhouse.functions.text import strip, normalize_text
from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.dedupe import DedupeOrder, first_by_minimum, first_by_ranking

# Expected status values for orders and items.
STATUSES = ("Cancelled", "Complete", "Processing", "Returned", "Shipped")

WRITTEN_AT_COLUMN = "warehouse_created_at"

# Timestamps of the lifecycle stages that follow the creation of an order or item.
MILESTONE_COLUMNS = ("shipped_at", "delivered_at", "returned_at")


@dataclass(frozen=True)
class Feed:
    """Cleaning and deduplication rules for a raw table."""

    source: str
    key: str
    columns: tuple[str, ...]
    precedence: DedupeOrder
    first_per_key: Callable[..., DataFrame] = first_by_ranking

    def without_milestones(self) -> "Feed":
        """Return a copy without :data:`MILESTONE_COLUMNS`. They are the last tiebreakers, so no other value changes."""
        return replace(
            self,
            columns=tuple(
                column for column in self.columns if column not in MILESTONE_COLUMNS
            ),
        )

    def clean(self, raw_df: DataFrame) -> DataFrame:
        """Apply the ``columns`` expressions to every raw row, keeping ``loaded_at``."""
        return raw_df.selectExpr(*self.columns, "loaded_at")

    def pick(self, cleaned_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Deduplicate by the feed's key plus any additional columns in ``per``."""
        return self._winners(cleaned_df, [self.key, *per], cleaned_df.columns)

    def keep_winners(
        self, existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Upsert a cleaned batch, replacing an existing row only when the incoming row has higher precedence."""
        return self._winners(existing_df.unionByName(batch_df), key, batch_df.columns)

    def stage(self, raw_df: DataFrame, run_at: datetime) -> DataFrame:
        """Build the staging table by cleaning and deduplicating the raw rows and adding the run timestamp."""
        cleaned_df = self.clean(raw_df)
        output_columns = [
            column for column in cleaned_df.columns if column != "loaded_at"
        ]
        return self._winners(cleaned_df, [self.key], output_columns).withColumn(
            WRITTEN_AT_COLUMN, timestamp_literal(run_at)
        )

    def _winners(
        self, cleaned_df: DataFrame, key: Sequence[str], columns: Sequence[str]
    ) -> DataFrame:
        value_columns = [column for column in columns if column not in key]
        return self.first_per_key(cleaned_df, key, value_columns, self.precedence)


ORDERS = Feed(
    source="raw_orders",
    key="order_id",
    columns=(
        "order_id",
        "user_id",
        f"{normalize_text('status', STATUSES)} AS order_status",
        "num_of_item AS item_count",
        "created_at AS order_created_at",
        *MILESTONE_COLUMNS,
    ),
    precedence=DedupeOrder(latest=("order_created_at", "loaded_at")),
)

ITEMS = Feed(
    source="raw_order_items",
    key="order_item_id",
    columns=(
        "id AS order_item_id",
        "order_id",
        "user_id",
        "product_id",
        f"{normalize_text('status', STATUSES)} AS item_status",
        f"sale_price::{MONEY_TYPE} AS sale_price",
        "created_at AS item_created_at",
        *MILESTONE_COLUMNS,
    ),
    precedence=DedupeOrder(latest=("item_created_at", "loaded_at")),
)

USERS = Feed(
    source="raw_users",
    key="user_id",
    columns=(
        "id AS user_id",
        "age",
        *(
            f"{normalize_text(column)} AS {column}"
            for column in ("gender", "country", "city", "state")
        ),
        f"{normalize_text('traffic_source')} AS acquisition_channel",
        "created_at AS user_created_at",
    ),
    precedence=DedupeOrder(latest=("user_created_at", "loaded_at")),
    first_per_key=first_by_minimum,
)

PRODUCTS = Feed(
    source="raw_products",
    key="product_id",
    columns=(
        "id AS product_id",
        f"{strip('name')} AS product_name",
        f"{normalize_text('brand')} AS brand",
        f"{normalize_text('category')} AS product_category",
        f"{normalize_text('department')} AS department",
        f"upper({strip('sku')}) AS sku",
        *(f"{column}::{MONEY_TYPE} AS {column}" for column in ("cost", "retail_price")),
        "distribution_center_id",
    ),
    precedence=DedupeOrder(smallest=("sku",), latest=("loaded_at",)),
    first_per_key=first_by_minimum,
)
