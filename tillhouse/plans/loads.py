"""Incremental loads that keep the warehouse identical to a full build without rescanning the raw history.

A watermark on creation time misses late-arriving rows, cancellations and returns. A watermark on load time catches them,
because every row, however old, arrives with a new load time. The trade-off is that all tables downstream of staging are
rewritten, since a cost or address update can affect items of any age. Only items affected by the new loads are rejoined.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.times import timestamp_literal
from tillhouse.models.staging import WRITTEN_AT_COLUMN, Feed
from tillhouse.operators.lookup import flag_possible_matches
from tillhouse.plans.build import build, read_sources
from tillhouse.plans.erased import exclude_erased_users
from tillhouse.plans.tables import ENRICHED, FEEDS, MODELS, get_stored_tables
from tillhouse.session import run_concurrently
from tillhouse.settings import Run
from tillhouse.sources import Sources
from tillhouse.storage import Table, Version, Warehouse


def follow_loads(
    sources: Sources, warehouse: Warehouse, run: Run
) -> dict[str, Version]:
    """Merge new loads into staging, refresh the downstream layers, and return the published versions.

    Staging tables retain ``loaded_at`` to rank incoming rows against stored ones. A table without that column was
    loaded by creation time and may have drifted, so it is rebuilt. An interrupted run is safe to retry.
    """
    raw_dfs = read_sources(sources, MODELS.values(), run)
    staging_tables = {name: warehouse.table(MODELS[name].spec) for name in FEEDS}
    watermarks = dict(
        zip(
            FEEDS,
            run_concurrently(
                warehouse.spark, _get_latest_load_time, staging_tables.values()
            ),
        )
    )
    model = MODELS[ENRICHED]
    fact_table = warehouse.table(model.spec)
    # After an interrupted run or a write by another job, the fact table may be missing more than just the new loads.
    current_version = fact_table.current()
    is_in_sync = (
        current_version is not None
        and current_version.built_from == _get_input_versions(warehouse)
    )

    def load_staging_table(name: str) -> Version:
        table, feed = staging_tables[name], FEEDS[name]
        return table.publish(
            _draft_staging_version(
                warehouse, table, feed, raw_dfs[feed.source], watermarks[name], run
            ),
            run.at,
        )

    published_versions = dict(
        zip(FEEDS, run_concurrently(warehouse.spark, load_staging_table, FEEDS))
    )
    if is_in_sync and all(watermarks[name] for name in model.inputs):
        facts_df = _recompute_changed_facts(warehouse, watermarks, run)
    else:
        facts_df = model.rows(run, *map(get_stored_tables(warehouse), model.inputs))
    published_versions[ENRICHED] = fact_table.publish(
        replace(fact_table.draft(facts_df), built_from=_get_input_versions(warehouse)),
        run.at,
    )
    return published_versions | build(
        sources, warehouse, run, select=["marts"], full_refresh=True
    )


def _get_input_versions(warehouse: Warehouse) -> dict[str, int]:
    versions = {
        name: warehouse.table(MODELS[name].spec).current()
        for name in MODELS[ENRICHED].inputs
    }
    return {name: version.number for name, version in versions.items() if version}


def _recompute_changed_facts(
    warehouse: Warehouse, watermarks: Mapping[str, datetime], run: Run
) -> DataFrame:
    """Return all fact rows, recomputing those whose item, product or customer was loaded at or after its watermark."""
    model = MODELS[ENRICHED]
    read_table = get_stored_tables(warehouse)
    updates_by_key = {
        FEEDS[name]
        .key: read_table(name)
        .where(col("loaded_at") >= timestamp_literal(watermarks[name]))
        for name in model.inputs
    }

    def filter_rows(df: DataFrame, affected: bool) -> DataFrame:
        return (
            flag_possible_matches(df, updates_by_key, "_touched")
            .where(col("_touched") == affected)
            .drop("_touched")
        )

    items_df, *dimension_dfs = map(read_table, model.inputs)
    unaffected_df = filter_rows(read_table(ENRICHED), affected=False).withColumn(
        WRITTEN_AT_COLUMN, timestamp_literal(run.at)
    )
    return model.rows(
        run, filter_rows(items_df, affected=True), *dimension_dfs
    ).unionByName(unaffected_df)


def _get_latest_load_time(table: Table) -> datetime | None:
    current_version = table.current()
    return (
        table.latest("loaded_at")
        if current_version and "loaded_at" in current_version.columns.names
        else None
    )


def _draft_staging_version(
    warehouse: Warehouse,
    table: Table,
    feed: Feed,
    raw_df: DataFrame,
    watermark: datetime | None,
    run: Run,
) -> Version:
    def clean_and_deduplicate(df: DataFrame) -> DataFrame:
        return exclude_erased_users(warehouse, feed.pick(feed.clean(df))).withColumn(
            WRITTEN_AT_COLUMN, timestamp_literal(run.at)
        )

    if watermark is None:
        return table.draft(clean_and_deduplicate(raw_df))
    # Reread the latest stored load, in case it was still being written during the previous run.
    return table.draft_merge(
        clean_and_deduplicate(
            raw_df.where(col("loaded_at") >= timestamp_literal(watermark))
        ),
        [feed.key],
        feed.keep_winners,
    )
