"""Micro-batch processing with ``foreachBatch`` and exactly-once semantics.

Batches are append-only: they write entries to the job's state stores, and inserts and retractions to its target table.
Each append is sorted by key, so later batches read only the ranges around their own keys.

After a restart, Spark replays the unfinished batch with the same id. Every table version records the id of the batch
that wrote it, so a replayed batch skips the tables it has already committed to and writes the rest.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.merge import (
    MergeFn,
    cancel_out,
    build_changelog,
    having_keys,
    build_key_range_predicate,
    upsert,
)
from tillhouse.plans.erased import exclude_erased_users
from tillhouse.storage import Table, TableSpec, Version, Warehouse
from tillhouse.storage.scratch import Scratch
from tillhouse.storage.warehouse import STREAMING_SCHEMA

StateReducer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Pace:
    """Trigger, rate limit and compaction settings for a streaming job.

    Attributes:
        files_per_batch: Maximum number of source files per micro-batch. The rest are deferred to later batches.
        interval: Processing-time trigger interval, such as ``"5 minutes"``. With ``None``, the job processes all
            available data and stops.
        batches_per_compaction: Number of appends a table can accumulate before the small ones are compacted.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    batches_per_compaction: int = 30


@dataclass(frozen=True)
class KeyedStateStore:
    """The per-key state of a streaming job, backed by a warehouse table.

    ``settle`` reduces entries to the current state, such as the deduplicated row for an id or a customer's totals. It
    must return the same result whether or not some of the entries have already been reduced.
    """

    name: str
    key: Sequence[str]
    settle: StateReducer

    @property
    def spec(self) -> TableSpec:
        """The spec of the backing table."""
        return TableSpec(STREAMING_SCHEMA, self.name)


@dataclass(frozen=True)
class StateUpdate:
    """The entries a batch appended to a state store, with the state of their keys before and after the update."""

    entries: DataFrame
    before: DataFrame
    after: DataFrame

    @property
    def changes(self) -> DataFrame:
        """A changelog for updating downstream aggregates: old rows have ``weight`` -1 and new rows have +1."""
        return build_changelog(self.before, self.after)


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch attempt, with scratch space for intermediate results that is released when it ends."""

    id: int
    warehouse: Warehouse
    scratch: Scratch
    pace: Pace

    def merge(
        self,
        target: TableSpec,
        df: DataFrame,
        key: Sequence[str],
        merge_fn: MergeFn = upsert,
    ) -> None:
        """Merge ``df`` into ``target`` by key and append the changes, unless an earlier attempt committed them."""
        table = self.warehouse.table(target)
        current = table.current()
        if self._made(current):
            return
        if current is None:
            changes_df = merge_fn(df.where("false"), df, key).selectExpr(
                "*", "1L AS weight"
            )
        else:
            df = self.scratch.materialize(df)
            before_df = self.scratch.materialize(
                _filter_to_matching_keys(table.read(current), df, key)
            )
            changes_df = cancel_out(
                build_changelog(before_df, merge_fn(before_df, df, key))
            )
        self._append(table, changes_df, key, cancel_out, is_changelog=True)

    def book(self, state_store: KeyedStateStore, entries_df: DataFrame) -> StateUpdate:
        """Append reduced entries to a state store, unless an earlier attempt did, and return the state update."""
        table = self.warehouse.table(state_store.spec)
        version = table.current()
        if not self._made(version):
            version = self._append(
                table, entries_df, state_store.key, state_store.settle
            )

        *previous_folders, latest_folder = version.folders
        entries_df = table.read(replace(version, folders=[latest_folder]))
        if not previous_folders:
            return StateUpdate(entries_df, entries_df.where("false"), entries_df)
        existing_df = table.read(replace(version, folders=previous_folders))
        before_df = self.scratch.materialize(
            state_store.settle(
                _filter_to_matching_keys(existing_df, entries_df, state_store.key)
            )
        )
        return StateUpdate(
            entries_df, before_df, state_store.settle(before_df.unionByName(entries_df))
        )

    def _append(
        self,
        table: Table,
        entries_df: DataFrame,
        key: Sequence[str],
        reducer: StateReducer,
        is_changelog: bool = False,
    ) -> Version:
        current = table.current()
        if current and len(current.folders) >= self.pace.batches_per_compaction:
            to_compact = replace(
                current,
                folders=current.folders[
                    -_count_folders_to_compact(table.folder_sizes(current)) :
                ],
            )
            compacted = table.draft(
                reducer(table.read(replace(to_compact, is_changelog=False))).orderBy(
                    *key
                ),
                to_compact,
            )
            table.publish(
                replace(compacted, is_changelog=is_changelog), batch_id=current.batch_id
            )
        appended = table.draft_append(entries_df.orderBy(*key))
        return table.publish(
            replace(appended, is_changelog=is_changelog), batch_id=self.id
        )

    def _made(self, version: Version | None) -> bool:
        return version is not None and version.batch_id == self.id


def _filter_to_matching_keys(
    existing_df: DataFrame, batch_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    return having_keys(
        existing_df.where(build_key_range_predicate(batch_df, key[0])), batch_df, key
    )


def _count_folders_to_compact(sizes: Sequence[int]) -> int:
    """Return how many of the newest folders to compact.

    Compaction starts at the first folder no larger than all later folders combined, falling back to the last two. This
    limits write amplification: a large history is rewritten only once as much data has been appended to it.
    """
    return next(
        (
            len(sizes) - i
            for i, size in enumerate(sizes[:-1])
            if size <= sum(sizes[i + 1 :])
        ),
        2,
    )


def start(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: TableSpec,
    apply_batch: Callable[[DataFrame, MicroBatch], None],
    trigger_config: Pace,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the streaming query that maintains ``target``. The checkpoint is stored in the table's folder."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(warehouse.spark) as scratch:
            apply_batch(
                exclude_erased_users(warehouse, batch_df),
                MicroBatch(batch_id, warehouse, scratch, trigger_config),
            )

    trigger = (
        {"availableNow": True}
        if trigger_config.interval is None
        else {"processingTime": trigger_config.interval}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.table(target).path}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
