"""Maintain the three SCD Type 2 snapshot tables.

The sources have no reliable update timestamp, so changes are detected by comparing column values.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.functions.times import timestamp_literal
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.versions import apply_extracts, count_changes_per_run
from tillhouse.plans.erased import exclude_erased_users
from tillhouse.session import run_concurrently
from tillhouse.sources import Sources
from tillhouse.storage import TableSpec, Warehouse
from tillhouse.storage.table import NO_MONTH_PARTITION
from tillhouse.storage.warehouse import SNAPSHOTS_SCHEMA

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SnapshotSpec:
    """An SCD2 snapshot definition: source table, business key, columns tracked for changes, and user ID column."""

    name: str
    source: str
    key: str
    tracked: tuple[str, ...]
    user_column: str | None = "user_id"

    @property
    def spec(self) -> TableSpec:
        """The table spec, partitioned by ``valid_to`` month so that immutable closed versions are not rewritten."""
        return TableSpec(
            SNAPSHOTS_SCHEMA,
            self.name,
            by_month_of="valid_to",
            few_months_per_write=True,
        )


ORDERS = SnapshotSpec(
    "snp_orders",
    "order_extracts",
    "order_id",
    ("status", "shipped_at", "delivered_at", "returned_at"),
)
USERS = SnapshotSpec(
    "snp_users", "user_extracts", "id", ("city", "state", "country"), user_column="id"
)
PRODUCTS = SnapshotSpec(
    "snp_products",
    "product_extracts",
    "id",
    ("name", "category", "cost", "retail_price"),
    None,
)
SNAPSHOTS = {snapshot.name: snapshot for snapshot in (ORDERS, USERS, PRODUCTS)}


def run_snapshots(
    sources: Sources, warehouse: Warehouse, through: datetime | None = None
) -> DataFrame:
    """Apply new extracts to each snapshot one at a time, and return change counts for all extracts so far."""

    def update_snapshot(snapshot: SnapshotSpec) -> DataFrame:
        extracts = sources.read(snapshot.source)
        extract_times = get_extract_times(extracts, through=through)
        last_applied_at = get_last_applied_time(warehouse, snapshot)
        if not extract_times:
            _apply_extracts(warehouse, snapshot, extracts, [])
        for extracted_at in extract_times:
            if last_applied_at is None or extracted_at > last_applied_at:
                _apply_extracts(warehouse, snapshot, extracts, [extracted_at])
        change_counts = count_changes_per_run(
            warehouse.table(snapshot.spec).read(), extract_times, snapshot.key
        )
        return change_counts.select(lit(snapshot.name).alias("snapshot_name"), "*")

    return union_by_name(
        run_concurrently(warehouse.spark, update_snapshot, SNAPSHOTS.values())
    )


def catch_up(
    sources: Sources,
    warehouse: Warehouse,
    snapshot: SnapshotSpec,
    through: datetime | None = None,
) -> None:
    """Apply all extracts since the last completed run, optionally up to ``through``, in one pass and one write."""
    extracts = sources.read(snapshot.source)
    _apply_extracts(
        warehouse,
        snapshot,
        extracts,
        get_extract_times(
            extracts, get_last_applied_time(warehouse, snapshot), through
        ),
    )


def apply_extract(
    warehouse: Warehouse,
    snapshot: SnapshotSpec,
    extract: DataFrame,
    extracted_at: datetime,
) -> None:
    """Apply one full extract of the source table. Reapplying the latest extract is a no-op."""
    last_applied_at = get_last_applied_time(warehouse, snapshot)
    if last_applied_at is not None and extracted_at < last_applied_at:
        raise ValueError(
            f"{snapshot.name} already holds the extract of {last_applied_at}, which is later than {extracted_at}"
        )
    if extracted_at != last_applied_at:
        _apply_extracts(
            warehouse,
            snapshot,
            extract.withColumn("extracted_at", timestamp_literal(extracted_at)),
            [extracted_at],
        )


def derive_history(sources: Sources, snapshot: SnapshotSpec) -> DataFrame:
    """Compute the full SCD2 history from all extracts without storing it."""
    extracts = sources.read(snapshot.source)
    return apply_extracts(
        None, extracts, get_extract_times(extracts), snapshot.key, snapshot.tracked
    )


def get_last_applied_time(
    warehouse: Warehouse, snapshot: SnapshotSpec
) -> datetime | None:
    """Return the timestamp of the latest extract applied to the snapshot table, or None if there is none."""
    current = warehouse.table(snapshot.spec).current()
    return current and current.run_at


def get_extract_times(
    extracts: DataFrame, after: datetime | None = None, through: datetime | None = None
) -> list[datetime]:
    """Return the distinct extract timestamps in ``(after, through]``, in ascending order.

    Collecting them to the driver is safe: there is one per scheduled run, regardless of extract size.
    """
    extract_times = extracts.select("extracted_at")
    if after is not None:
        extract_times = extract_times.where(
            col("extracted_at") > timestamp_literal(after)
        )
    if through is not None:
        extract_times = extract_times.where(
            col("extracted_at") <= timestamp_literal(through)
        )
    return sorted(row.extracted_at for row in extract_times.distinct().collect())


def _apply_extracts(
    warehouse: Warehouse,
    snapshot: SnapshotSpec,
    extracts: DataFrame,
    extract_times: Sequence[datetime],
) -> None:
    """Apply consecutive extracts. If there are none, only create an empty snapshot table when it does not exist."""
    table = warehouse.table(snapshot.spec)
    current = table.current()
    if current and not extract_times:
        return
    first_extracted_at = min(extract_times, default=None)
    last_extracted_at = max(extract_times, default=None)
    open_partition = current and current.only([NO_MONTH_PARTITION])
    pending_extracts = extracts.where(
        col("extracted_at").between(
            timestamp_literal(first_extracted_at), timestamp_literal(last_extracted_at)
        )
    )
    versions = apply_extracts(
        open_partition and table.read(open_partition),
        pending_extracts,
        extract_times,
        snapshot.key,
        snapshot.tracked,
    )
    versions = exclude_erased_users(warehouse, versions, snapshot.user_column)
    table.publish(
        table.draft(versions, replacing=open_partition), run_at=last_extracted_at
    )
    log.info(
        "applied %d extracts to %s, up to %s",
        len(extract_times),
        snapshot.name,
        last_extracted_at,
    )
