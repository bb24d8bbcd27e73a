"""DuckDB reference SQL for the scheduled run log and the erasure report."""

from tillhouse.functions.expected_sql import timestamp_literal, union_all, with_ctes
from tillhouse.history.expected_sql import HISTORIES
from tillhouse.models.expected_sql import WAREHOUSE, marts, seen
from tillhouse.plans.expected_sql import INCREMENTAL_TABLES
from tillhouse.plans.tables import ENRICHED, MODELS
from tillhouse.quality.expected_sql import freshness, graded_checks
from tillhouse.settings import CLOSING_RUN, MONTHLY_RUNS, Run


def _run_log_sql(run_number: int, run: Run) -> str:
    load_cutoff = (
        timestamp_literal(run.loaded_through) if run.loaded_through else "'infinity'"
    )
    ctes = {name: f"FROM {name}_{run_number}" for name in MODELS}
    ctes |= {name: WAREHOUSE[name] for name in ("items", "sales", "customers")}
    steps = [
        f"SELECT 'freshness', 'raw_products', 'skipped', count(*) FROM {seen('raw_products', run)}",
        *(
            f"SELECT 'freshness', '{source}', (SELECT status FROM ({freshness(source, run)})), count(*) FROM {seen(source, run)}"
            for source in ("raw_orders", "raw_order_items", "raw_users")
        ),
        *(
            f"SELECT 'snapshot', '{name}', 'pass', count(*) FROM {name} WHERE valid_from <= {load_cutoff}"
            for name in HISTORIES
        ),
        *(
            f"SELECT 'build', '{name}', 'pass', count(*) FROM {name}_{run_number}"
            for name in MODELS
        ),
        f"""SELECT 'check', model, arg_min(status, list_position(['fail', 'warn', 'pass'], status)),
            sum(failing_rows)::BIGINT FROM ({with_ctes(ctes, graded_checks(run))}) GROUP BY model""",
    ]
    return f"SELECT {timestamp_literal(run.at)} AS run_at, * FROM ({union_all(steps)}) log(step, target, status, row_count)"


def _erasure_diff_sql(name: str) -> str:
    key = MODELS[name].key if name in MODELS else "scd_id"
    control_total = (
        f"coalesce(sum({MODELS[name].control}), 0)" if name in MODELS else "NULL"
    )
    return f"""
        SELECT '{name}' AS model, count(*) AS row_count,
            (SELECT count(*) FROM (SELECT {key} FROM {name} EXCEPT SELECT {key} FROM {name}_left)) AS removed_rows,
            (SELECT count(*) FROM (FROM {name}_left EXCEPT FROM {name})) AS changed_rows,
            {control_total}::DECIMAL(38,2) AS control_total
        FROM {name}_left"""


_POST_ERASURE_CTES = {
    "erased": """
        SELECT id FROM user_extracts
        EXCEPT SELECT id FROM user_extracts WHERE extracted_at = (SELECT max(extracted_at) FROM user_extracts)""",
    "stg_products_left": "FROM stg_products",
    "snp_users_left": "FROM snp_users ANTI JOIN erased USING (id)",
    **{
        f"{name}_left": f"FROM {name} ANTI JOIN erased ON user_id = erased.id"
        for name in (
            "stg_users",
            "stg_orders",
            "stg_order_items",
            ENRICHED,
            "snp_orders",
        )
    },
    **{
        f"{name}_left": sql
        for name, sql in marts(
            f"{ENRICHED}_left", "stg_users_left", CLOSING_RUN
        ).items()
    },
}

WAREHOUSE_SCHEDULED_RUN = with_ctes(
    INCREMENTAL_TABLES | HISTORIES,
    union_all(
        _run_log_sql(*numbered_run) for numbered_run in enumerate(MONTHLY_RUNS, start=1)
    ),
)
WAREHOUSE_ERASE_CUSTOMERS = with_ctes(
    WAREHOUSE | HISTORIES | _POST_ERASURE_CTES,
    union_all(map(_erasure_diff_sql, [*MODELS, "snp_users", "snp_orders"])),
)
