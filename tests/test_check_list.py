"""Pin all 76 data quality checks so that any change to the library's suite is caught."""

from collections import Counter

from tests.shop import append_rows
from tillhouse.quality.queries import dq_accepted_range
from tillhouse.quality.suite import (
    ACCEPTED_VALUES_CHECKS,
    FOREIGN_KEY_CHECKS,
    get_warehouse_checks,
)
from tillhouse.settings import CLOSING_RUN

# Expected checks by table and column. Table-level checks use an empty column name.
CHECKS = {
    "stg_orders": {
        "order_id": "unique not_null",
        "user_id": "not_null relationships",
        "order_status": "not_null accepted_values",
    },
    "stg_order_items": {
        "order_item_id": "unique not_null",
        "order_id": "not_null relationships",
        "product_id": "not_null relationships",
        "user_id": "not_null relationships",
        "item_status": "not_null accepted_values",
        "sale_price": "not_null",
        "": "no_future_orders",
    },
    "stg_users": {"user_id": "unique not_null", "acquisition_channel": "not_null"},
    "stg_products": {
        "product_id": "unique not_null",
        "product_category": "not_null",
        "cost": "not_null accepted_range",
        "retail_price": "not_null accepted_range",
    },
    "int_order_items_enriched": {
        "order_item_id": "unique not_null",
        "order_id": "not_null",
        "user_id": "not_null",
        "product_id": "not_null",
        "sale_price": "not_null accepted_range",
        "item_status": "not_null accepted_values",
        "product_category": "not_null",
        "acquisition_channel": "not_null",
        "is_revenue_item": "not_null",
        "is_returned": "not_null",
        "is_cancelled": "not_null",
        "": "cancelled_not_in_revenue returned_not_in_revenue returned_has_date sale_price_bounds",
    },
    "mart_order_performance": {
        "order_month": "unique not_null",
        "order_count": "not_null accepted_range",
        "gross_revenue": "not_null accepted_range",
        "margin_pct": "accepted_range",
        "": "revenue_reconciliation",
    },
    "mart_customer_acquisition": {
        "acquisition_channel": "unique not_null",
        "registered_customers": "not_null accepted_range",
        "conversion_rate_pct": "accepted_range",
        "total_revenue": "not_null accepted_range",
    },
    "mart_product_category_returns": {
        "product_category": "unique not_null",
        "return_rate_pct": "not_null accepted_range",
        "net_revenue": "not_null",
    },
    "mart_customer_lifetime_value": {
        "user_id": "unique not_null",
        "lifetime_value": "not_null accepted_range",
        "customer_status": "not_null accepted_values",
        "total_orders": "not_null accepted_range",
        "": "active_recent never_ordered_zero_ltv",
    },
}


def test_suite_has_expected_checks_and_only_two_have_warn_severity():
    columns = [(table, column) for table in CHECKS for column in CHECKS[table]]
    expected = [
        (table, column, name)
        for table, column in columns
        for name in CHECKS[table][column].split()
    ]
    checks = get_warehouse_checks(CLOSING_RUN)
    assert len(expected) == 76 and Counter(
        (check.model, check.column, check.name) for check in checks
    ) == Counter(expected)
    assert {
        check.name: check.severity for check in checks if check.severity
    } == dict.fromkeys(["returned_has_date", "sale_price_bounds"], "warn")


def test_foreign_keys_and_accepted_values_match_expected():
    foreign_keys = {
        ("user_id", "stg_users"),
        ("order_id", "stg_orders"),
        ("product_id", "stg_products"),
    }
    assert {
        (check.column, check.parent) for check in FOREIGN_KEY_CHECKS
    } == foreign_keys
    order_statuses = "Cancelled Complete Processing Returned Shipped"
    customer_statuses = "active lapsed never_ordered"
    accepted = {
        ("order_status", order_statuses),
        ("item_status", order_statuses),
        ("customer_status", customer_statuses),
    }
    assert {
        (check.column, " ".join(sorted(check.accepted)))
        for check in ACCEPTED_VALUES_CHECKS
    } == accepted


def test_range_checks_do_not_require_orders_table(spark, tmp_path):
    for table in ("raw_order_items", "raw_products", "raw_users"):
        append_rows(tmp_path, table, [])
    assert dq_accepted_range(spark, str(tmp_path)).count() == 12
