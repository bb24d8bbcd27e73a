"""Expected results of the built-in data quality checks, as DuckDB SQL with one statement per check."""

from tillhouse.functions.expected_sql import (
    count_where,
    percent,
    ratio,
    timestamp_literal,
    union_all,
    with_ctes,
)
from tillhouse.history.expected_sql import SNP_ORDERS, SNP_PRODUCTS, SNP_USERS
from tillhouse.history.snapshots import SNAPSHOTS, SnapshotSpec
from tillhouse.models.expected_sql import (
    WAREHOUSE,
    full_build,
    seen,
    staged_orders,
    staged_products,
    staged_users,
)
from tillhouse.models.staging import MILESTONE_COLUMNS
from tillhouse.plans import expected_sql as runs
from tillhouse.plans.tables import CUSTOMERS, ENRICHED, MODELS
from tillhouse.quality.audits import PII_PATTERN
from tillhouse.quality.suite import (
    ACCEPTED_VALUES_CHECKS,
    FOREIGN_KEY_CHECKS,
    REQUIRED_COLUMNS,
)
from tillhouse.settings import CLOSING_RUN, DECEMBER_RUN, Run

_EXTRACTED_COLUMNS = {
    "stg_orders": (
        "user_id",
        "order_status",
        "item_count",
        "order_created_at",
        *MILESTONE_COLUMNS,
    ),
    "stg_users": (
        "age",
        "gender",
        "country",
        "city",
        "state",
        "acquisition_channel",
        "user_created_at",
    ),
    "stg_products": (
        "product_name",
        "brand",
        "product_category",
        "department",
        "sku",
        "cost",
        "retail_price",
    ),
}

_RANGE_CHECK_COLUMNS = {
    ">= 0": (
        ("stg_products", "cost"),
        ("stg_products", "retail_price"),
        (ENRICHED, "sale_price"),
        ("mart_order_performance", "gross_revenue"),
        ("mart_customer_acquisition", "total_revenue"),
        (CUSTOMERS, "lifetime_value"),
        (CUSTOMERS, "total_orders"),
    ),
    ">= 1": (
        ("mart_order_performance", "order_count"),
        ("mart_customer_acquisition", "registered_customers"),
    ),
    "BETWEEN 0 AND 100": (
        ("mart_order_performance", "margin_pct"),
        ("mart_customer_acquisition", "conversion_rate_pct"),
        ("mart_product_category_returns", "return_rate_pct"),
    ),
}
_SOURCE_ID_COLUMNS = {
    "raw_orders": "order_id",
    "raw_order_items": "id",
    "raw_users": "id",
    "raw_products": "id",
}


def _check_counts_sql(
    model: str,
    column: str,
    checked_expr: str,
    failing_count_expr: str,
    extra_columns: str = "",
) -> str:
    return f"""
        SELECT '{model}' AS model, '{column}' AS column_name, count({checked_expr}) AS checked_rows,
            {failing_count_expr} AS failing_rows {extra_columns} FROM {model}"""


def _unique_check_sql(model: str, key: str) -> str:
    return _check_counts_sql(model, key, key, f"count({key}) - count(DISTINCT {key})")


def _accepted_values_sql(model: str, column: str, values: str) -> str:
    fail_condition = f"{column} IS NOT NULL AND {column} NOT IN {values}"
    failing_values_sql = (
        f", count(DISTINCT {column}) FILTER ({fail_condition}) AS failing_values"
    )
    return _check_counts_sql(
        model, column, column, count_where(fail_condition), failing_values_sql
    )


def _status_check_sql(
    name: str, check_date: str, status: str, fail_condition: str
) -> str:
    return f"""
        SELECT '{name}' AS check_name, DATE '{check_date}' AS checked_on, count(*) AS checked_rows,
            {count_where(fail_condition)} AS failing_rows
        FROM customers WHERE customer_status = '{status}'"""


def _all_status_checks_sql(check_date: str) -> list[str]:
    return [
        _status_check_sql(
            "active_recent",
            check_date,
            "active",
            f"DATE '{check_date}' - last_order_date > 90",
        ),
        _status_check_sql(
            "never_ordered_zero_ltv",
            check_date,
            "never_ordered",
            "NOT (lifetime_value = 0 AND total_orders = 0)",
        ),
    ]


def freshness(table: str, run: Run = CLOSING_RUN) -> str:
    """Return SQL for a raw table's age and freshness status as of the given run."""
    age_us = (
        f"(epoch_us({timestamp_literal(run.at)}) - epoch_us(max(created_at)))::HUGEINT"
    )
    return f"""
        SELECT '{table}' AS source_table, max(created_at) AS max_created_at, {ratio(age_us, "3600000000")} AS age_hours,
            CASE WHEN {age_us} IS NULL OR {age_us} > 72 * 3600000000 THEN 'error'
                WHEN {age_us} > 24 * 3600000000 THEN 'warn' ELSE 'pass' END AS status
        FROM {seen(table, run)}"""


def _build_decision_sql(name: str, severity: str) -> str:
    fact_inputs = ["stg_order_items", "stg_products", "stg_users"]
    upstream = (
        []
        if name.startswith("stg_")
        else fact_inputs if name == ENRICHED else [*fact_inputs, ENRICHED]
    )
    fail_condition = "status = 'fail'" if severity == "error" else "false"
    return f"""
        SELECT '{severity}' AS default_severity, '{name}' AS model, failed_checks, warned_checks,
            CASE WHEN failed_checks > 0 THEN 'failed' WHEN upstream > 0 THEN 'blocked' ELSE 'released' END AS outcome,
            if(failed_checks + upstream = 0, (SELECT count(*) FROM {name}), (SELECT count(*) FROM {name}_december))
                AS visible_rows
        FROM (
            SELECT {count_where(f"model = '{name}' AND {fail_condition}")} AS failed_checks,
                {count_where(f"model = '{name}' AND status <> 'pass' AND NOT ({fail_condition})")} AS warned_checks,
                {count_where(f"list_contains({upstream}::VARCHAR[], model) AND {fail_condition}")} AS upstream
            FROM graded_checks)"""


def _reconciliation_sql(
    build_mode: str, order_performance_sql: str, acquisition_sql: str
) -> str:
    return f"""
        SELECT '{build_mode}' AS build_mode, *,
            abs(order_performance_revenue - channel_revenue)::DECIMAL(18,2) AS discrepancy,
            if(discrepancy <= 0.01, 'pass', 'fail') AS status
        FROM (SELECT (SELECT sum(gross_revenue) FROM ({order_performance_sql}))::DECIMAL(18,2) AS order_performance_revenue,
            (SELECT sum(total_revenue) FROM ({acquisition_sql}))::DECIMAL(18,2) AS channel_revenue)"""


def _snapshot_checks_sql(snapshot: SnapshotSpec) -> list[str]:
    same_key = f"e.{snapshot.key} = v.{snapshot.key}"
    earlier_version_exists = f"EXISTS (FROM {snapshot.name} e WHERE {same_key} AND e.valid_from < v.valid_from"
    unchanged = " AND ".join(
        f"e.{column} IS NOT DISTINCT FROM v.{column}" for column in snapshot.tracked
    )
    violation_conditions = {
        "ends_after_start": "valid_to <= valid_from",
        "no_overlap": f"{earlier_version_exists} AND coalesce(e.valid_to > v.valid_from, true))",
        "opens_on_change": f"{earlier_version_exists} AND e.valid_to = v.valid_from AND {unchanged})",
    }
    return [
        f"""SELECT '{rule}' AS check_name, '{snapshot.name}' AS model, count(*) AS checked_rows,
            {count_where(condition)} AS failing_rows FROM {snapshot.name} v"""
        for rule, condition in violation_conditions.items()
    ]


def _latest_extract_sql(table: str) -> str:
    return f"""(SELECT *, extracted_at AS loaded_at, NULL AS distribution_center_id FROM {table}
        QUALIFY extracted_at = max(extracted_at) OVER ())"""


def _mismatch_counts_sql(model: str, column: str) -> str:
    def count_sql(join_clause: str, condition: str = "true") -> str:
        return f"(SELECT count(*) FROM {join_clause} USING ({MODELS[model].key}) WHERE {condition})"

    staged = f"{model} s"
    extracted = f"{model}_extracted e"
    return f"""
        SELECT '{model}' AS model, '{column}' AS column_name,
            {count_sql(f"{extracted} ANTI JOIN {staged}")} AS missing_rows,
            {count_sql(f"{staged} ANTI JOIN {extracted}")} AS surplus_rows,
            {count_sql(f"{staged} JOIN {extracted}")} AS compared_rows,
            {count_sql(f"{staged} JOIN {extracted}", f"s.{column} IS DISTINCT FROM e.{column}")} AS differing_rows"""


def _timeline_checks_sql(
    model: str, status_column: str, created_at_column: str
) -> list[str]:
    rules = [
        ("in_sequence", "shipped_at", f"shipped_at >= {created_at_column}"),
        ("in_sequence", "delivered_at", "delivered_at >= shipped_at"),
        ("in_sequence", "returned_at", "returned_at >= delivered_at"),
        (
            "fits_status",
            "shipped_at",
            f"if({status_column} = 'Shipped', shipped_at IS NOT NULL, NULL)",
        ),
        (
            "fits_status",
            "delivered_at",
            f"if({status_column} = 'Complete', delivered_at IS NOT NULL, NULL)",
        ),
    ]
    return [
        f"SELECT '{name}' AS check_name, * FROM ({_check_counts_sql(model, column, pass_condition, count_where(f'NOT ({pass_condition})'))})"
        for name, column, pass_condition in rules
    ]


def _personal_data_check_sql(model: str) -> str:
    return f"""
        SELECT '{model}' AS model, count(*) AS checked_rows,
            {count_where(f"regexp_matches(concat_ws(chr(10), *COLUMNS(*)), '{PII_PATTERN}')")} AS failing_rows
        FROM {model}"""


_COLUMN_CHECK_QUERIES = {
    "unique": union_all(
        _unique_check_sql(name, model.key) for name, model in MODELS.items()
    ),
    "not_null": union_all(
        _check_counts_sql(model, column, "*", f"count(*) - count({column})")
        for model, columns in REQUIRED_COLUMNS.items()
        for column in columns
    ),
    "accepted_values": union_all(
        _accepted_values_sql(check.model, check.column, str(check.accepted))
        for check in ACCEPTED_VALUES_CHECKS
    ),
    "relationships": union_all(
        _accepted_values_sql(
            check.model, check.column, f"(SELECT {check.column} FROM {check.parent})"
        )
        for check in FOREIGN_KEY_CHECKS
    ),
    "accepted_range": union_all(
        _check_counts_sql(
            model, column, column, count_where(f"NOT ({column} {range_condition})")
        )
        for range_condition, columns in _RANGE_CHECK_COLUMNS.items()
        for model, column in columns
    ),
}

_RETURNS_WITHOUT_TIME = """
    SELECT order_item_id, item_status, returned_at, item_created_at FROM items
    WHERE is_returned AND returned_at IS NULL"""
_FUTURE_ITEMS = f"""
    SELECT order_item_id, order_id, item_created_at, {timestamp_literal(CLOSING_RUN.at)} AS checked_at FROM stg_order_items
    WHERE item_created_at > checked_at"""
_OVERPRICED_ITEMS = f"""
    SELECT order_item_id, product_id, product_name, sale_price, retail_price,
        {percent("sale_price - retail_price", "retail_price")} AS pct_above_retail
    FROM items WHERE retail_price > 0 AND 5 * sale_price > 6 * retail_price"""
_REVENUE_GAP = """
    SELECT 1 WHERE (abs((SELECT sum(gross_revenue) FROM mart_order_performance)
        - (SELECT sum(total_revenue) FROM mart_customer_acquisition)) <= 0.01) IS NOT TRUE"""

_VIOLATION_CHECKS = (
    (
        "cancelled_not_in_revenue",
        ENRICHED,
        "FROM sales WHERE item_status = 'Cancelled'",
    ),
    ("returned_not_in_revenue", ENRICHED, "FROM sales WHERE item_status = 'Returned'"),
    ("returned_has_date", ENRICHED, _RETURNS_WITHOUT_TIME),
    ("sale_price_bounds", ENRICHED, _OVERPRICED_ITEMS),
    ("revenue_reconciliation", "mart_order_performance", _REVENUE_GAP),
)


def graded_checks(run: Run) -> str:
    """Return SQL for the severity and status of every check as of the given run."""
    run_timestamp = timestamp_literal(run.at)
    future_orders_check = (
        "no_future_orders",
        "stg_order_items",
        f"FROM stg_order_items WHERE item_created_at > {run_timestamp}",
    )
    failure_queries = [
        *(
            f"SELECT '{name}' AS check_name, model, column_name, failing_rows FROM ({sql})"
            for name, sql in _COLUMN_CHECK_QUERIES.items()
        ),
        *(
            f"SELECT '{name}', '{model}', '', count(*) FROM ({sql})"
            for name, model, sql in (*_VIOLATION_CHECKS, future_orders_check)
        ),
        *(
            f"SELECT check_name, '{CUSTOMERS}', '', failing_rows FROM ({sql})"
            for sql in _all_status_checks_sql(str(run.day))
        ),
    ]
    return f"""
        SELECT check_name, model, column_name,
            if(check_name IN ('returned_has_date', 'sale_price_bounds'), 'warn', 'error') AS severity, failing_rows,
            CASE WHEN failing_rows = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
        FROM ({union_all(failure_queries)})"""


def _quarantined_rows_sql(model: str, *extra_rules: tuple[str, str, str]) -> str:
    """Return SQL with one row per staged row and failed rule: a null required column or one of ``extra_rules``.

    Each extra rule is a tuple of check name, column and failure condition.
    """
    rules = [
        *(
            ("not_null", column, f"{column} IS NULL")
            for column in REQUIRED_COLUMNS[model]
        ),
        *extra_rules,
    ]
    return union_all(
        f"""SELECT '{model}' AS model, {MODELS[model].key} AS row_id, '{name}' AS check_name, '{column}' AS column_name
        FROM {model} WHERE {fail_condition}"""
        for name, column, fail_condition in rules
    )


def _negative_value_check(column: str) -> tuple[str, str, str]:
    return "accepted_range", column, f"{column} < 0"


def _accepted_status_check(column: str) -> tuple[str, str, str]:
    return (
        "accepted_values",
        column,
        f"{column} NOT IN ('Cancelled', 'Complete', 'Processing', 'Returned', 'Shipped')",
    )


def _foreign_key_check(column: str, parent: str) -> tuple[str, str, str]:
    valid_keys_sql = (
        f"SELECT {column} FROM stg_{parent} EXCEPT SELECT row_id FROM bad_{parent}"
    )
    return (
        "relationships",
        column,
        f"{column} IS NOT NULL AND {column} NOT IN ({valid_keys_sql})",
    )


_GRADED_CHECKS = graded_checks(CLOSING_RUN)

_QUARANTINED = {
    "bad_users": _quarantined_rows_sql("stg_users"),
    "bad_products": _quarantined_rows_sql(
        "stg_products",
        _negative_value_check("cost"),
        _negative_value_check("retail_price"),
    ),
    "bad_orders": _quarantined_rows_sql(
        "stg_orders",
        _accepted_status_check("order_status"),
        _foreign_key_check("user_id", "users"),
    ),
    "bad_items": _quarantined_rows_sql(
        "stg_order_items",
        _accepted_status_check("item_status"),
        _negative_value_check("sale_price"),
        *(
            _foreign_key_check(f"{parent}_id", f"{parent}s")
            for parent in ("user", "product", "order")
        ),
        (
            "no_future_orders",
            "",
            f"item_created_at > {timestamp_literal(CLOSING_RUN.at)}",
        ),
    ),
}

WAREHOUSE_QUARANTINE_BUILD = with_ctes(
    WAREHOUSE | _QUARANTINED, union_all(f"FROM {name}" for name in _QUARANTINED)
)
QUALITY_SUITE = with_ctes(WAREHOUSE, _GRADED_CHECKS)
SOURCE_FRESHNESS = union_all(
    [
        *map(freshness, ("raw_orders", "raw_order_items", "raw_users")),
        "SELECT 'raw_products', NULL, NULL, 'skipped'",
    ]
)
DQ_UNIQUE = with_ctes(
    WAREHOUSE,
    union_all(
        [
            _COLUMN_CHECK_QUERIES["unique"],
            *(
                _unique_check_sql(*table_and_key)
                for table_and_key in _SOURCE_ID_COLUMNS.items()
            ),
        ]
    ),
)
DQ_NOT_NULL = with_ctes(WAREHOUSE, _COLUMN_CHECK_QUERIES["not_null"])
DQ_ACCEPTED_VALUES = with_ctes(WAREHOUSE, _COLUMN_CHECK_QUERIES["accepted_values"])
DQ_RELATIONSHIPS = with_ctes(WAREHOUSE, _COLUMN_CHECK_QUERIES["relationships"])
DQ_ACCEPTED_RANGE = with_ctes(WAREHOUSE, _COLUMN_CHECK_QUERIES["accepted_range"])
DQ_CUSTOMER_STATUS = with_ctes(
    WAREHOUSE,
    union_all(
        _all_status_checks_sql("2026-01-01") + _all_status_checks_sql("2026-01-08")
    ),
)
DQ_RETURNED_HAS_DATE = with_ctes(WAREHOUSE, _RETURNS_WITHOUT_TIME)
DQ_NO_FUTURE_ORDERS = with_ctes(WAREHOUSE, _FUTURE_ITEMS)
DQ_SALE_PRICE_BOUNDS = with_ctes(WAREHOUSE, _OVERPRICED_ITEMS)
DQ_REVENUE_FLAGS = with_ctes(
    WAREHOUSE,
    f"""SELECT item_status, count(*) AS item_count, {count_where("is_revenue_item")} AS revenue_items,
        {count_where("is_returned")} AS returned_items, {count_where("is_cancelled")} AS cancelled_items,
        {count_where("is_revenue_item IS NULL AND is_returned IS NULL AND is_cancelled IS NULL")} AS unflagged_items,
        {count_where("is_revenue_item AND item_status IN ('Cancelled', 'Returned')")} AS failing_rows
    FROM items GROUP BY item_status""",
)
WAREHOUSE_GATED_BUILD = with_ctes(
    WAREHOUSE
    | full_build(DECEMBER_RUN, "_december")
    | {"graded_checks": _GRADED_CHECKS},
    union_all(
        _build_decision_sql(name, severity)
        for severity in ("error", "warn")
        for name in MODELS
    ),
)
DQ_REVENUE_RECONCILIATION = union_all(
    [
        _reconciliation_sql(
            "full", runs.MART_ORDER_PERFORMANCE, runs.MART_CUSTOMER_ACQUISITION
        ),
        _reconciliation_sql(
            "incremental",
            runs.INC_MART_ORDER_PERFORMANCE,
            runs.MERGE_MART_CUSTOMER_ACQUISITION,
        ),
    ]
)
DQ_PII_ABSENT = with_ctes(
    WAREHOUSE | {"snp_users": SNP_USERS},
    union_all(map(_personal_data_check_sql, [*MODELS, "snp_users"])),
)
DQ_FULFILMENT_TIMELINE = with_ctes(
    WAREHOUSE,
    union_all(
        _timeline_checks_sql("stg_orders", "order_status", "order_created_at")
        + _timeline_checks_sql("stg_order_items", "item_status", "item_created_at")
    ),
)
DQ_HISTORY_INTEGRITY = with_ctes(
    {"snp_orders": SNP_ORDERS, "snp_users": SNP_USERS, "snp_products": SNP_PRODUCTS},
    union_all(
        sql for snapshot in SNAPSHOTS.values() for sql in _snapshot_checks_sql(snapshot)
    ),
)
DQ_STAGING_AGAINST_EXTRACTS = with_ctes(
    {
        **WAREHOUSE,
        "stg_orders_extracted": staged_orders(
            _latest_extract_sql("order_extracts"), CLOSING_RUN
        ),
        "stg_users_extracted": staged_users(
            _latest_extract_sql("user_extracts"), CLOSING_RUN
        ),
        "stg_products_extracted": staged_products(
            _latest_extract_sql("product_extracts"), CLOSING_RUN
        ),
    },
    union_all(
        _mismatch_counts_sql(model, column)
        for model, columns in _EXTRACTED_COLUMNS.items()
        for column in columns
    ),
)
