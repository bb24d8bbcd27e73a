"""DuckDB SQL for the expected results of the predefined warehouse runs. Each table snapshot is a CTE."""

from dataclasses import replace

from tillhouse.functions.expected_sql import (
    count_where,
    timestamp_literal,
    union_all,
    with_ctes,
)
from tillhouse.models import expected_sql as models
from tillhouse.models.expected_sql import WAREHOUSE, full_build, seen
from tillhouse.plans.tables import CUSTOMERS, ENRICHED, MODELS
from tillhouse.settings import CLOSING_RUN, DECEMBER_RUN, MONTHLY_RUNS, Run

_RUNS_BY_NUMBER = dict(enumerate(MONTHLY_RUNS, start=1))
_CREATION_TIME_MODELS = {
    "stg_orders": (models.staged_orders, "raw_orders", "order_created_at"),
    "stg_order_items": (models.staged_items, "raw_order_items", "item_created_at"),
    "stg_users": (models.staged_users, "raw_users", "user_created_at"),
}


def _after_watermark_sql(
    source: str,
    source_column: str,
    target: str | None,
    target_column: str,
    lookback_days: int = 0,
) -> str:
    if target is None:
        return source
    watermark = f"(SELECT max({target_column}) FROM {target})"
    return f"(FROM {source} WHERE {watermark} IS NULL OR {source_column} > {watermark} - INTERVAL {lookback_days} DAY)"


def _upsert_sql(target: str | None, batch: str, key: str) -> str:
    if target is None:
        return f"FROM {batch}"
    return f"FROM {batch} UNION ALL FROM {target} s ANTI JOIN {batch} b ON s.{key} IS NOT DISTINCT FROM b.{key}"


def _merge_batch_sql(name: str, target: str | None, batch: str, run: Run) -> str:
    """Return SQL for the target table after a run's batch is merged into it."""
    key = MODELS[name].key
    if name == "mart_order_performance" and target:
        latest_month = f"(SELECT max(order_month) FROM {target})"
        batch = f"(FROM {batch} WHERE {latest_month} IS NULL OR order_month >= {latest_month} - INTERVAL 3 MONTH)"
    if name in (*_CREATION_TIME_MODELS, ENRICHED, "mart_order_performance"):
        return _upsert_sql(target, batch, key)
    if target is None:
        return f"SELECT *, {timestamp_literal(run.at)} AS changed_at FROM {batch}"
    content_struct = "row(*COLUMNS(lambda c: c NOT IN ('changed_at', 'warehouse_created_at'))) AS content"
    batch_with_changed_at = f"""(
        SELECT b.* EXCLUDE (content), coalesce(s.changed_at, {timestamp_literal(run.at)}) AS changed_at
        FROM (SELECT *, {content_struct} FROM {batch}) b
        LEFT JOIN (SELECT changed_at, {content_struct} FROM {target}) s ON b.content IS NOT DISTINCT FROM s.content)"""
    return _upsert_sql(target, batch_with_changed_at, key)


def _build_incremental_tables(lookback_days: int = 0) -> dict[str, str]:
    """Return a ``<name>_<n>`` CTE for each table after run ``n``, built incrementally from its stored upstream tables."""
    ctes = {}
    for run_number, run in _RUNS_BY_NUMBER.items():
        previous_snapshots = {
            name: f"{name}_{run_number - 1}" if run_number > 1 else None
            for name in MODELS
        }
        batches = {
            name: stage(
                _after_watermark_sql(
                    seen(raw_table, run),
                    "created_at",
                    previous_snapshots[name],
                    watermark_column,
                    lookback_days,
                ),
                run,
            )
            for name, (
                stage,
                raw_table,
                watermark_column,
            ) in _CREATION_TIME_MODELS.items()
        }
        batches["stg_products"] = models.staged_products(seen("raw_products", run), run)
        new_items = _after_watermark_sql(
            f"stg_order_items_{run_number}",
            "item_created_at",
            previous_snapshots[ENRICHED],
            "item_created_at",
        )
        batches[ENRICHED] = models.enriched_items(
            new_items, f"stg_products_{run_number}", f"stg_users_{run_number}", run
        )
        batches |= models.marts(
            f"{ENRICHED}_{run_number}", f"stg_users_{run_number}", run
        )
        for name, batch in batches.items():
            ctes[f"{name}_batch_{run_number}"] = batch
            ctes[f"{name}_{run_number}"] = _merge_batch_sql(
                name, previous_snapshots[name], f"{name}_batch_{run_number}", run
            )
    return ctes


def _merge_full_builds_sql(name: str) -> str:
    """Return SQL for one table after the three runs, with each batch computed from all rows visible to that run."""
    ctes, target = {}, None
    for run_number, run in _RUNS_BY_NUMBER.items():
        ctes |= full_build(run, f"_{run_number}")
        ctes[f"stored_{run_number}"] = _merge_batch_sql(
            name, target, f"{name}_{run_number}", run
        )
        target = f"stored_{run_number}"
    return with_ctes(ctes, f"FROM {target}")


def _control_totals_sql(name: str) -> str:
    return f"count(*) AS row_count, coalesce(sum({MODELS[name].control}), 0)::DECIMAL(38,2) AS control_total"


def _incremental_run_totals_sql(name: str, run_number: int) -> str:
    added_keys = f"SELECT {MODELS[name].key} FROM {name}_{run_number}"
    if run_number > 1:
        added_keys += f" EXCEPT SELECT {MODELS[name].key} FROM {name}_{run_number - 1}"
    return f"""
        SELECT {timestamp_literal(_RUNS_BY_NUMBER[run_number].at)} AS run_at, '{name}' AS model, row_count,
            (SELECT count(*) FROM ({added_keys})) AS added_rows, control_total
        FROM (SELECT {_control_totals_sql(name)} FROM {name}_{run_number})"""


def _drift_sql(name: str) -> str:
    key = MODELS[name].key
    compared_columns = (
        "COLUMNS(lambda c: c NOT IN ('changed_at', 'warehouse_created_at'))"
    )

    def count_sql(columns: str, left: str, set_operator: str, right: str) -> str:
        return f"(SELECT count(*) FROM (SELECT {columns} FROM {left} {set_operator} SELECT {columns} FROM {right}))"

    unchanged_count = count_sql(compared_columns, name, "INTERSECT", f"{name}_3")
    return f"""
        SELECT '{name}' AS model, {count_sql(key, name, "EXCEPT", f"{name}_3")} AS added_rows,
            {count_sql(key, f"{name}_3", "EXCEPT", name)} AS removed_rows,
            {count_sql(key, name, "INTERSECT", f"{name}_3")} - {unchanged_count} AS changed_rows, {unchanged_count} AS unchanged_rows"""


def _full_build_totals_sql(name: str, run_number: int) -> str:
    previous_count = (
        f"(SELECT count(*) FROM {name}_{run_number - 1})" if run_number > 1 else "0"
    )
    return f"""
        SELECT {timestamp_literal(_RUNS_BY_NUMBER[run_number].at)} AS run_at, '{name}' AS model, row_count,
            row_count - {previous_count} AS added_rows, control_total
        FROM (SELECT {_control_totals_sql(name)} FROM {name}_{run_number})"""


def _column_profile_sql(name: str) -> str:
    stored_table = f"({_merge_batch_sql(name, None, name, CLOSING_RUN)})"
    return f"""
        SELECT '{name}' AS model, column_name,
            replace(replace(lower(column_type), 'varchar', 'string'), 'timestamp', 'timestamp_ntz') AS data_type,
            count AS row_count, count - coalesce(filled, 0) AS null_rows, coalesce(blank, 0) AS empty_rows,
            min AS min_value, max AS max_value
        FROM (SUMMARIZE FROM {stored_table}) LEFT JOIN (
            SELECT column_name, count(*) AS filled, {count_where("text = ''")} AS blank
            FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {stored_table}) ON COLUMNS(*) INTO NAME column_name VALUE text)
            GROUP BY column_name
        ) USING (column_name)"""


INCREMENTAL_TABLES = _build_incremental_tables()
_LAYER_RUN_TABLES = {
    **full_build(DECEMBER_RUN, "_december"),
    **{name: sql for name, sql in WAREHOUSE.items() if name.startswith("stg_")},
    ENRICHED: f"FROM {ENRICHED}_december",
    **models.marts(ENRICHED, "stg_users", CLOSING_RUN),
}

STG_ORDERS = with_ctes(WAREHOUSE, "FROM stg_orders")
STG_ORDER_ITEMS = with_ctes(WAREHOUSE, "FROM stg_order_items")
STG_USERS = with_ctes(WAREHOUSE, "FROM stg_users")
STG_PRODUCTS = with_ctes(WAREHOUSE, "FROM stg_products")
INT_ORDER_ITEMS_ENRICHED = with_ctes(WAREHOUSE, "FROM items")
MART_ORDER_PERFORMANCE = with_ctes(WAREHOUSE, "FROM mart_order_performance")
MART_CUSTOMER_ACQUISITION = with_ctes(WAREHOUSE, "FROM mart_customer_acquisition")
MART_PRODUCT_CATEGORY_RETURNS = with_ctes(
    WAREHOUSE, "FROM mart_product_category_returns"
)
MART_CUSTOMER_LIFETIME_VALUE = with_ctes(WAREHOUSE, "FROM customers")
MART_CUSTOMER_LIFETIME_VALUE_60D = with_ctes(
    full_build(replace(CLOSING_RUN, active_days=60)), f"FROM {CUSTOMERS}"
)

INC_STG_ORDERS = with_ctes(INCREMENTAL_TABLES, "FROM stg_orders_3")
INC_STG_ORDER_ITEMS = with_ctes(INCREMENTAL_TABLES, "FROM stg_order_items_3")
INC_STG_USERS = with_ctes(INCREMENTAL_TABLES, "FROM stg_users_3")
INC_STG_ORDER_ITEMS_LOOKBACK = with_ctes(
    _build_incremental_tables(lookback_days=30), "FROM stg_order_items_3"
)
INC_INT_ORDER_ITEMS_ENRICHED = with_ctes(INCREMENTAL_TABLES, f"FROM {ENRICHED}_3")
MERGE_STG_PRODUCTS = _merge_full_builds_sql("stg_products")
INC_MART_ORDER_PERFORMANCE = _merge_full_builds_sql("mart_order_performance")
MERGE_MART_CUSTOMER_ACQUISITION = _merge_full_builds_sql("mart_customer_acquisition")
MERGE_MART_PRODUCT_CATEGORY_RETURNS = _merge_full_builds_sql(
    "mart_product_category_returns"
)
MERGE_MART_CUSTOMER_LIFETIME_VALUE = _merge_full_builds_sql(CUSTOMERS)

WAREHOUSE_FULL_BUILD = with_ctes(
    WAREHOUSE,
    union_all(
        f"""SELECT '{name}' AS model, 'analytics_{"marts" if name.startswith("mart_") else "staging"}' AS target_schema,
            {_control_totals_sql(name)} FROM {name}"""
        for name in MODELS
    ),
)
WAREHOUSE_INCREMENTAL_RUNS = with_ctes(
    INCREMENTAL_TABLES,
    union_all(
        _incremental_run_totals_sql(name, run_number)
        for run_number in _RUNS_BY_NUMBER
        for name in MODELS
    ),
)
WAREHOUSE_LAYER_RUN = with_ctes(
    _LAYER_RUN_TABLES,
    union_all(
        f"""SELECT '{name}' AS model, {_control_totals_sql(name)},
            {timestamp_literal((DECEMBER_RUN if name == ENRICHED else CLOSING_RUN).at)} AS built_at FROM {name}"""
        for name in MODELS
    ),
)
WAREHOUSE_RESTART_AFTER_STOP = with_ctes(
    INCREMENTAL_TABLES, f"SELECT * EXCLUDE (changed_at) FROM {CUSTOMERS}_3"
)
WAREHOUSE_FULL_REFRESH = with_ctes(
    WAREHOUSE | INCREMENTAL_TABLES, union_all(map(_drift_sql, MODELS))
)
WAREHOUSE_RUNS_BY_LOAD_TIME = with_ctes(
    {
        name: sql
        for run_number, run in _RUNS_BY_NUMBER.items()
        for name, sql in full_build(run, f"_{run_number}").items()
    },
    union_all(
        _full_build_totals_sql(name, run_number)
        for run_number in _RUNS_BY_NUMBER
        for name in MODELS
    ),
)
WAREHOUSE_COLUMN_PROFILE = with_ctes(
    WAREHOUSE, union_all(map(_column_profile_sql, MODELS))
)
