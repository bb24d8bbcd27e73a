"""Data quality checks for the warehouse, and the job that runs them."""

import logging
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, count_if, expr

from tillhouse.models.marts import CUSTOMER_STATUSES
from tillhouse.models.staging import STATUSES
from tillhouse.plans.build import select_models
from tillhouse.plans.tables import (
    CUSTOMERS,
    ENRICHED,
    LAYER_SCHEMAS,
    MODELS,
    get_stored_tables,
)
from tillhouse.quality.checks import (
    AcceptedValues,
    Check,
    ForeignKey,
    RowCheck,
    TotalsMatch,
    Unique,
    accepted_range,
    count_failures,
    assign_check_status,
    not_null,
)
from tillhouse.settings import Run
from tillhouse.storage import TableSpec, Warehouse
from tillhouse.storage.scratch import materialize
from tillhouse.storage.warehouse import QUALITY_SCHEMA

log = logging.getLogger(__name__)

CHECK_RESULTS = TableSpec(QUALITY_SCHEMA, "check_results")

UNIQUE_KEY_CHECKS = [
    Unique(model=name, column=model.key) for name, model in MODELS.items()
]

# The columns of each table that must not be null.
REQUIRED_COLUMNS = {
    "stg_orders": ("order_id", "user_id", "order_status"),
    "stg_order_items": (
        "order_item_id",
        "order_id",
        "product_id",
        "user_id",
        "item_status",
        "sale_price",
    ),
    "stg_users": ("user_id", "acquisition_channel"),
    "stg_products": ("product_id", "product_category", "cost", "retail_price"),
    ENRICHED: (
        "order_item_id",
        "order_id",
        "user_id",
        "product_id",
        "sale_price",
        "item_status",
        "product_category",
        "acquisition_channel",
        "is_revenue_item",
        "is_returned",
        "is_cancelled",
    ),
    "mart_order_performance": ("order_month", "order_count", "gross_revenue"),
    "mart_customer_acquisition": (
        "acquisition_channel",
        "registered_customers",
        "total_revenue",
    ),
    "mart_product_category_returns": (
        "product_category",
        "return_rate_pct",
        "net_revenue",
    ),
    CUSTOMERS: ("user_id", "lifetime_value", "customer_status", "total_orders"),
}
NOT_NULL_CHECKS = [
    not_null(model, column)
    for model, columns in REQUIRED_COLUMNS.items()
    for column in columns
]

ACCEPTED_VALUES_CHECKS = [
    AcceptedValues(model="stg_orders", column="order_status", accepted=STATUSES),
    AcceptedValues(model="stg_order_items", column="item_status", accepted=STATUSES),
    AcceptedValues(model=ENRICHED, column="item_status", accepted=STATUSES),
    AcceptedValues(
        model=CUSTOMERS, column="customer_status", accepted=CUSTOMER_STATUSES
    ),
]

FOREIGN_KEY_CHECKS = [
    ForeignKey(model="stg_orders", column="user_id", parent="stg_users"),
    ForeignKey(model="stg_order_items", column="order_id", parent="stg_orders"),
    ForeignKey(model="stg_order_items", column="product_id", parent="stg_products"),
    ForeignKey(model="stg_order_items", column="user_id", parent="stg_users"),
]

ACCEPTED_RANGE_CHECKS = [
    accepted_range("stg_products", "cost", 0),
    accepted_range("stg_products", "retail_price", 0),
    accepted_range(ENRICHED, "sale_price", 0),
    accepted_range("mart_order_performance", "order_count", 1),
    accepted_range("mart_order_performance", "gross_revenue", 0),
    accepted_range("mart_order_performance", "margin_pct", 0, 100),
    accepted_range("mart_customer_acquisition", "registered_customers", 1),
    accepted_range("mart_customer_acquisition", "conversion_rate_pct", 0, 100),
    accepted_range("mart_customer_acquisition", "total_revenue", 0),
    accepted_range("mart_product_category_returns", "return_rate_pct", 0, 100),
    accepted_range(CUSTOMERS, "lifetime_value", 0),
    accepted_range(CUSTOMERS, "total_orders", 0),
]

# If either check fails, all revenue metrics are overstated.
NOT_IN_REVENUE_CHECKS = [
    RowCheck(
        name=f"{status.lower()}_not_in_revenue",
        model=ENRICHED,
        applies=f"item_status = '{status}'",
        fails="is_revenue_item",
        show=("order_item_id", "item_status", "is_revenue_item", "sale_price"),
    )
    for status in ("Cancelled", "Returned")
]

REVENUE_RECONCILIATION_CHECK = TotalsMatch(
    name="revenue_reconciliation",
    model="mart_order_performance",
    amount="gross_revenue",
    other_model="mart_customer_acquisition",
    other_amount="total_revenue",
    tolerance=Decimal("0.01"),
)

NEVER_ORDERED_ZERO_LTV_CHECK = RowCheck(
    name="never_ordered_zero_ltv",
    model=CUSTOMERS,
    applies="customer_status = 'never_ordered'",
    fails="lifetime_value <> 0 OR total_orders <> 0",
    show=("user_id", "customer_status", "lifetime_value", "total_orders"),
)

# Warning only: metrics are based on the status, so a missing return timestamp does not affect them.
RETURNED_HAS_DATE_CHECK = RowCheck(
    name="returned_has_date",
    model=ENRICHED,
    severity="warn",
    applies="is_returned",
    fails="returned_at IS NULL",
    show=("order_item_id", "item_status", "returned_at", "item_created_at"),
)

# Warning only: more than 20% above the retail price is usually a typo or the wrong product, but can be legitimate.
SALE_PRICE_BOUNDS_CHECK = RowCheck(
    name="sale_price_bounds",
    model=ENRICHED,
    severity="warn",
    applies="retail_price > 0",
    fails="sale_price > 1.2 * retail_price",
    show=(
        "order_item_id",
        "product_id",
        "product_name",
        "sale_price",
        "retail_price",
        "CAST(100 * (sale_price - retail_price) / retail_price AS DECIMAL(18,2)) AS pct_above_retail",
    ),
)


def active_recent(run: Run) -> RowCheck:
    """Return a check that every active customer has ordered recently. It starts to fail as the mart becomes stale."""
    cutoff = f"DATE '{run.active_since}'"
    return RowCheck(
        name="active_recent",
        model=CUSTOMERS,
        applies="customer_status = 'active'",
        fails=f"last_order_date < {cutoff}",
        show=(
            "user_id",
            "customer_status",
            "last_order_date",
            f"{cutoff} AS cutoff_date",
        ),
    )


def no_future_orders(run: Run) -> RowCheck:
    """Return a check for future-dated items, which also advance the high-water mark and make later loads miss rows."""
    run_timestamp = f"TIMESTAMP_NTZ '{run.at}'"
    return RowCheck(
        name="no_future_orders",
        model="stg_order_items",
        fails=f"item_created_at > {run_timestamp}",
        show=(
            "order_item_id",
            "order_id",
            "item_created_at",
            f"{run_timestamp} AS checked_at",
        ),
    )


def get_warehouse_checks(run: Run) -> list[Check]:
    """Return all checks for the nine warehouse tables."""
    return [
        *UNIQUE_KEY_CHECKS,
        *NOT_NULL_CHECKS,
        *ACCEPTED_VALUES_CHECKS,
        *FOREIGN_KEY_CHECKS,
        *ACCEPTED_RANGE_CHECKS,
        *NOT_IN_REVENUE_CHECKS,
        REVENUE_RECONCILIATION_CHECK,
        active_recent(run),
        NEVER_ORDERED_ZERO_LTV_CHECK,
        RETURNED_HAS_DATE_CHECK,
        no_future_orders(run),
        SALE_PRICE_BOUNDS_CHECK,
    ]


def find_check(
    run: Run, name: str, model: str | None = None, column: str | None = None
) -> Check:
    """Return the single check with the given name. Pass ``model`` and ``column`` if the name is ambiguous."""
    matches = [
        check
        for check in get_warehouse_checks(run)
        if check.name == name
        and model in (None, check.model)
        and column in (None, check.column)
    ]
    if len(matches) != 1:
        raise ValueError(
            f"{len(matches)} checks match {name!r}; give a name, model and column that only one has"
        )
    return matches[0]


def count_flags_by_status(items_df: DataFrame) -> DataFrame:
    """For each status, count the enriched items that have each flag and those that violate the revenue rules."""
    is_unflagged = coalesce("is_revenue_item", "is_returned", "is_cancelled").isNull()
    is_failing = expr(" OR ".join(check.violated for check in NOT_IN_REVENUE_CHECKS))
    return items_df.groupBy("item_status").agg(
        count("*").alias("item_count"),
        count_if("is_revenue_item").alias("revenue_items"),
        count_if("is_returned").alias("returned_items"),
        count_if("is_cancelled").alias("cancelled_items"),
        count_if(is_unflagged).alias("unflagged_items"),
        count_if(is_failing).alias("failing_rows"),
    )


@dataclass(frozen=True)
class QualityReport:
    """Per-check results, the failure and warning counts, and the row count of each checked table."""

    results: DataFrame
    failed_checks: int
    warned_checks: int
    table_rows: dict[str, int]

    @property
    def passed(self) -> bool:
        """Whether no check failed. Warnings do not count as failures."""
        return self.failed_checks == 0


def check_warehouse(
    warehouse: Warehouse,
    run: Run,
    default_severity: str = "error",
    select: Collection[str] = tuple(LAYER_SCHEMAS),
) -> QualityReport:
    """Run all checks on the selected layers or tables, without stopping at a failure, and store the results."""
    selected_models = {model.name for model in select_models(select)}
    checks = [
        check for check in get_warehouse_checks(run) if check.model in selected_models
    ]
    failures_df = materialize(count_failures(get_stored_tables(warehouse), checks))
    results_df = warehouse.store(
        CHECK_RESULTS, assign_check_status(failures_df, default_severity), run.at
    )
    status_counts = Counter(row.status for row in results_df.select("status").collect())
    # Every table has a not-null check that covers all its rows, so checked_rows is the table's row count.
    row_counts = {
        row.model: row.checked_rows
        for row in failures_df.where("check_name = 'not_null'").collect()
    }
    report = QualityReport(
        results_df, status_counts["fail"], status_counts["warn"], row_counts
    )
    log.log(
        logging.INFO if report.passed else logging.ERROR,
        "%d checks passed, %d warned and %d failed",
        *(status_counts[status] for status in ("pass", "warn", "fail")),
    )
    return report
