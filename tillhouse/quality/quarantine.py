"""A build that quarantines invalid rows with their failure reasons, whereas the gated build blocks whole tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    lit,
    size,
    struct,
    when,
)

from tillhouse.operators.frames import count_rows_per_frame, union_by_name
from tillhouse.operators.lookup import join_dimensions
from tillhouse.plans.build import build, read_sources
from tillhouse.plans.erased import exclude_erased_users
from tillhouse.plans.tables import (
    ENRICHED,
    FEEDS,
    MODELS,
    TableProvider,
    get_stored_tables,
)
from tillhouse.quality.checks import (
    AcceptedValues,
    Check,
    ForeignKey,
    RowCheck,
    accepted_range,
    count_failures,
)
from tillhouse.quality.suite import get_warehouse_checks
from tillhouse.session import run_concurrently
from tillhouse.settings import Run
from tillhouse.sources import Sources
from tillhouse.storage import TableSpec, Warehouse
from tillhouse.storage.scratch import Scratch
from tillhouse.storage.warehouse import QUALITY_SCHEMA

# Maps each staging table to the table that stores its rejected rows.
QUARANTINE_TABLES = {
    name: TableSpec(QUALITY_SCHEMA, f"quarantined_{name}") for name in FEEDS
}

# Foreign keys may only reference valid rows, so parent tables are validated before their children.
_STAGING_DEPENDENCY_LEVELS = (
    ("stg_users", "stg_products"),
    ("stg_orders",),
    ("stg_order_items",),
)


class QuarantineError(Exception):
    """Raised when tables still fail an error-severity check after their invalid rows were quarantined."""


def build_with_quarantine(
    sources: Sources, warehouse: Warehouse, run: Run
) -> DataFrame:
    """Rebuild the warehouse from staged rows that pass all error checks; return valid and quarantined row counts.

    Invalid rows are written to :data:`QUARANTINE_TABLES` with all their columns plus ``reasons``. Quarantining a
    customer cascades to their orders and items, and a quarantined row is not replaced by an older row with the same ID.

    Raises:
        QuarantineError: The stored staging tables or enriched items fail an error check. The marts are not rebuilt.
    """
    raw_dfs = read_sources(sources, MODELS.values(), run)
    blocking_checks = [
        check for check in get_warehouse_checks(run) if check.severity != "warn"
    ]
    # The suite runs this check on the enriched items, which is too late to quarantine the row.
    sale_price_check = accepted_range("stg_order_items", "sale_price", 0)

    def validate_and_store(name: str) -> None:
        model = MODELS[name]
        staged_df = exclude_erased_users(
            warehouse, model.rows(run, *map(raw_dfs.get, model.inputs))
        )
        checks = [
            check
            for check in (*blocking_checks, sale_price_check)
            if check.model == name
        ]
        with Scratch(warehouse.spark) as scratch:
            checked_df = scratch.materialize(
                with_failure_reasons(
                    staged_df, model.key, checks, get_stored_tables(warehouse)
                )
            )
            warehouse.store(
                QUARANTINE_TABLES[name], checked_df.where(size("reasons") > 0), run.at
            )
            valid_df = checked_df.where(size("reasons") == 0).drop("reasons")
            warehouse.store(model.spec, model.refresh.in_full(valid_df, run), run.at)

    for level in _STAGING_DEPENDENCY_LEVELS:
        run_concurrently(warehouse.spark, validate_and_store, level)
    build(sources, warehouse, run, select=[ENRICHED], full_refresh=True)
    _assert_checks_pass(
        warehouse,
        [check for check in blocking_checks if check.model in (*FEEDS, ENRICHED)],
    )
    build(sources, warehouse, run, select=["marts"], full_refresh=True)

    valid_counts_df = count_rows_per_frame(
        {name: warehouse.table(MODELS[name].spec).read() for name in FEEDS}, "model"
    )
    quarantined_counts_df = count_rows_per_frame(
        {
            name: warehouse.table(spec).read()
            for name, spec in QUARANTINE_TABLES.items()
        },
        "model",
    )
    return valid_counts_df.toDF("model", "kept_rows").join(
        quarantined_counts_df.toDF("model", "quarantined_rows"), "model"
    )


def get_quarantine_reasons(warehouse: Warehouse) -> DataFrame:
    """Return one row per quarantined row (identified by ``model`` and ``row_id``) and failed check."""
    quarantined_dfs = {
        name: warehouse.table(spec).read() for name, spec in QUARANTINE_TABLES.items()
    }
    return union_by_name(
        df.selectExpr(
            f"'{name}' AS model", f"{MODELS[name].key} AS row_id", "inline(reasons)"
        )
        for name, df in quarantined_dfs.items()
    )


def with_failure_reasons(
    staged_df: DataFrame, key: str, checks: list[Check], parent_tables: TableProvider
) -> DataFrame:
    """Add a ``reasons`` array with the ``check_name`` and ``column_name`` of each check the row fails.

    Uniqueness checks are skipped because staging already deduplicates by key.
    """
    df, reasons = staged_df, []
    for check in checks:
        if isinstance(check, RowCheck):
            fail_condition = expr(check.violated)
        elif isinstance(check, AcceptedValues):
            fail_condition = ~col(check.column).isin(*check.accepted)
        elif isinstance(check, ForeignKey):
            match_column = f"_in_{check.parent}"
            parent_df = parent_tables(check.parent).select(
                check.column, lit(True).alias(match_column)
            )
            df = join_dimensions(
                df, {check.column: parent_df}, spread_by=key, how="left"
            )
            fail_condition = col(check.column).isNotNull() & col(match_column).isNull()
        else:
            continue
        reason = struct(
            lit(check.name).alias("check_name"), lit(check.column).alias("column_name")
        )
        reasons.append(when(fail_condition, reason))
    return df.select(
        *staged_df.columns, array_compact(array(*reasons)).alias("reasons")
    )


def _assert_checks_pass(warehouse: Warehouse, checks: list[Check]) -> None:
    failed_checks = (
        count_failures(get_stored_tables(warehouse), checks)
        .where("failing_rows > 0")
        .collect()
    )
    if failed_checks:
        raise QuarantineError(
            ", ".join(
                f"{row.model} fails {row.check_name} {row.column_name}"
                for row in failed_checks
            )
        )
