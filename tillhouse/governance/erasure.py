"""Erase customers from a stored warehouse. This is a separate job because regular merges never delete rows."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tillhouse.history.snapshots import SNAPSHOTS
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.merge import (
    count_differences,
    having_keys,
    build_key_range_predicate,
    without_keys,
)
from tillhouse.plans.build import select_models
from tillhouse.plans.erased import ERASED_USERS
from tillhouse.plans.tables import MODELS, Model, sharing_customers, get_stored_tables
from tillhouse.session import run_concurrently
from tillhouse.settings import Run
from tillhouse.storage import Table, Version, Warehouse
from tillhouse.storage.scratch import Scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ErasureResult:
    """The result of an erasure run.

    Attributes:
        report: The current row count and control total, and removed and changed row counts, per model and snapshot.
        obsolete_folders: Folders that no table version references but that may still contain erased rows. This library
            never deletes folders from earlier runs, so erasure is complete only once the retention job deletes these.
    """

    report: DataFrame
    obsolete_folders: list[str]


@dataclass(frozen=True)
class _TableDiff:
    """Counts of rows removed and changed relative to a table's pre-erasure version."""

    removed_rows: int = 0
    changed_rows: int = 0


def find_deleted_users(extracts_df: DataFrame) -> DataFrame:
    """Return each ``user_id`` that appears in an earlier extract but not in the latest one."""
    last_seen_df = extracts_df.groupBy(col("id").alias("user_id")).agg(
        F.max("extracted_at").alias("last_seen")
    )
    return last_seen_df.where(
        col("last_seen") < extracts_df.agg(F.max("extracted_at")).scalar()
    ).select("user_id")


def erase_customers(
    warehouse: Warehouse, users_df: DataFrame, run: Run
) -> ErasureResult:
    """Delete the rows for every ``user_id`` in ``users_df`` from all stored tables, and recompute the marts.

    The IDs are recorded first, so later loads cannot reintroduce them and an interrupted erasure can be retried.
    Tables with a customer ID column lose their version history. The operation is idempotent.
    Tables support only one writer at a time, so let streaming jobs finish their current batch and stop them first.
    """
    specs = {name: definition.spec for name, definition in (MODELS | SNAPSHOTS).items()}
    tables = {
        table.spec.name: warehouse.table(specs.get(table.spec.name, table.spec))
        for table in warehouse.tables()
    }
    initial_versions = {name: table.current() for name, table in tables.items()}
    erased_df = _record_erased_users(warehouse, users_df, run)

    user_columns = {
        name: SNAPSHOTS[name].user_column if name in SNAPSHOTS else "user_id"
        for name in tables
    }
    user_tables = [
        name
        for name, column in user_columns.items()
        if column in initial_versions[name].columns.names
    ]
    range_filter = build_key_range_predicate(erased_df, "erased_id")
    delete_diffs = run_concurrently(
        warehouse.spark,
        lambda name: _delete_erased_rows(
            tables[name], user_columns[name], erased_df, range_filter
        ),
        user_tables,
    )
    diffs = dict.fromkeys(tables, _TableDiff()) | dict(zip(user_tables, delete_diffs))

    def recompute_mart(mart: Model) -> tuple[str, _TableDiff]:
        return mart.name, _restate_mart(
            warehouse, mart, run, initial_versions[mart.name], diffs[mart.name]
        )

    marts = [model for model in select_models(["marts"]) if model.name in tables]
    with sharing_customers(marts, get_stored_tables(warehouse), run) as pending_marts:
        diffs.update(run_concurrently(warehouse.spark, recompute_mart, pending_marts))

    obsolete_folders = [
        folder for name in user_tables for folder in tables[name].unused_folders()
    ]
    log.info(
        "erased customers from %d tables; %d folders await removal",
        len(user_tables),
        len(obsolete_folders),
    )
    return ErasureResult(
        union_by_name(
            _build_report_row(tables[name], diffs[name])
            for name in specs
            if name in tables
        ),
        obsolete_folders,
    )


def _record_erased_users(
    warehouse: Warehouse, users_df: DataFrame, run: Run
) -> DataFrame:
    """Append new IDs to the erased users table and return the full table."""
    table = warehouse.table(ERASED_USERS)
    ids_df = users_df.selectExpr("bigint(user_id) AS erased_id").dropna().distinct()
    new_ids_df = (
        without_keys(ids_df, table.read(), ["erased_id"]) if table.current() else ids_df
    )
    if table.current() is None or not new_ids_df.isEmpty():
        table.publish(table.draft_append(new_ids_df), run.at)
    return table.read()


def _delete_erased_rows(
    table: Table, user_column: str, erased_df: DataFrame, range_filter: Column
) -> _TableDiff:
    """Rewrite the affected month partitions, or the whole table, without the erased users and drop earlier versions.

    A single scan, pruned by ``range_filter`` on ``erased_id``, finds the affected months and counts the rows to delete.
    """
    current = table.current()
    keys_df = erased_df.toDF(user_column)
    stored_df = table.read(replace(current, is_changelog=False))
    candidates_df = stored_df.withColumnRenamed(user_column, "erased_id").where(
        range_filter
    )
    counts_by_month = table.rows_per_month(
        having_keys(candidates_df, erased_df, ["erased_id"])
    )
    if not counts_by_month:
        if len(table.versions()) == 1:
            return _TableDiff()
        draft = replace(current, number=current.number + 1)
    elif table.spec.by_month_of:
        draft = table.draft_merge(
            keys_df, [user_column], without_keys, months=counts_by_month
        )
    else:
        draft = table.draft(without_keys(stored_df, keys_df, [user_column]))
    draft = replace(draft, is_changelog=current.is_changelog, forgets_earlier=True)
    table.publish(draft, current.run_at, current.batch_id)
    return _TableDiff(removed_rows=sum(counts_by_month.values()))


def _restate_mart(
    warehouse: Warehouse,
    mart: Model,
    run: Run,
    initial_version: Version,
    delete_diff: _TableDiff,
) -> _TableDiff:
    """Recompute a mart from the remaining rows and overwrite it if it is out of date.

    The write is skipped if the result differs from ``initial_version`` only by the rows that were already deleted.
    """
    table = warehouse.table(mart.spec)
    with Scratch(warehouse.spark) as scratch:
        mart_df = scratch.materialize(
            mart.rows(run, *map(get_stored_tables(warehouse), mart.inputs))
        )
        added, removed, changed, _ = count_differences(
            table.read(initial_version), mart_df, [mart.key]
        ).first()
        if added or changed or removed > delete_diff.removed_rows:
            table.publish(
                replace(
                    table.draft(mart.refresh.in_full(mart_df, run)),
                    forgets_earlier=True,
                ),
                run.at,
            )
    return _TableDiff(removed, changed)


def _build_report_row(table: Table, diff: _TableDiff) -> DataFrame:
    """Build a table's report row: its current row count and control total, and its removed and changed row counts."""
    name, control_total = table.spec.name, lit(None)
    if name in MODELS:
        control_total = zeroifnull(
            F.sum(col(MODELS[name].control).cast("decimal(28,2)"))
        )
    return table.read().agg(
        lit(name).alias("model"),
        count("*").alias("row_count"),
        lit(diff.removed_rows).cast("bigint").alias("removed_rows"),
        lit(diff.changed_rows).cast("bigint").alias("changed_rows"),
        control_total.cast("decimal(38,2)").alias("control_total"),
    )
