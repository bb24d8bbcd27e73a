"""A versioned Parquet table with atomic commits.

Spark can neither ``MERGE`` into plain Parquet nor overwrite a folder that it is reading. Every write therefore goes to
a new folder, and a small numbered manifest file lists the folders that make up the table::

    analytics_staging/stg_orders/<one folder per write>/month=202511/part-*.parquet
    analytics_staging/stg_orders/_versions/00000002.json

Until the manifest is written, the write is an uncommitted *draft*: it can be read and validated, but is not visible to
readers of the table, and a failed job leaves the last published version intact.
"""

import json
import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tillhouse.operators.lookup import fits_broadcast
from tillhouse.operators.merge import (
    MergeFn,
    having_keys,
    build_key_range_predicate,
    collapse_changelog,
    upsert,
)
from tillhouse.sources.schemas import PII_COLUMNS
from tillhouse.storage.folder import Folder
from tillhouse.storage.scratch import COMPRESSION, Scratch

log = logging.getLogger(__name__)

# Partition value for rows with a null date or timestamp.
NO_MONTH_PARTITION = 0

# An insert-only merge adds a folder to a month partition. At this many folders, the partition is compacted into one.
FOLDERS_PER_MONTH = 16

_NET_ROWS_SQL = (
    "SELECT * EXCEPT (weight) FROM {changes} GROUP BY ALL HAVING sum(weight) > 0"
)


class TableNotStoredError(Exception):
    """Raised when accessing a table that has no published version."""


class PersonalDataError(Exception):
    """Raised on an attempt to write a PII column to a table."""


@dataclass(frozen=True)
class TableSpec:
    """The location and partitioning of a table.

    ``by_month_of`` names the date or timestamp column used to partition a large table by calendar month. A merge then
    rewrites only the affected partitions, and a filter on the column skips other months using file statistics.
    If ``month_column`` holds the first day of that month, it is derived from the partition paths, so a filter on it
    prunes other partitions without opening their files.

    Large writes are not shuffled: each task writes one file per month in its data. Small writes are first rebalanced by
    month to avoid small files. Set ``few_months_per_write`` to skip that shuffle too when a write spans only a few
    months anyway, such as when partitioning by load time.
    """

    schema: str
    name: str
    by_month_of: str | None = None
    few_months_per_write: bool = False
    month_column: str | None = None


@dataclass(frozen=True)
class Version:
    """A snapshot of a table: its schema, its data folders, and the run or micro-batch that wrote it.

    Attributes:
        is_changelog: Whether the folders hold a changelog, with a ``weight`` of +1 for inserts and -1 for retractions.
            The table is the net result, so writers append only the changes.
        forgets_earlier: Whether this version invalidates all earlier versions, for example after a data erasure.
        built_from: The upstream table version numbers, if a full build from them produces exactly these rows.
    """

    number: int
    columns: StructType
    folders: Sequence[str]
    run_at: datetime | None = None
    batch_id: int | None = None
    is_changelog: bool = False
    forgets_earlier: bool = False
    built_from: Mapping[str, int] | None = None

    def months(self) -> set[int]:
        """Return the non-empty month partitions of a partitioned table, such as 202511."""
        return set(map(_parse_partition_month, self.folders))

    def only(self, months: Collection[int]) -> "Version":
        """Return this version restricted to the given month partitions."""
        return replace(
            self,
            folders=[
                folder
                for folder in self.folders
                if _parse_partition_month(folder) in months
            ],
        )

    def since(self, start_time: datetime) -> "Version":
        """Return this version restricted to the partitions from the month of ``start_time`` onward."""
        return self.only(
            {
                month
                for month in self.months()
                if month >= 100 * start_time.year + start_time.month
            }
        )

    def to_json(self) -> str:
        """Serialize this version to a JSON manifest."""
        run_at = self.run_at and self.run_at.isoformat()
        return json.dumps(
            vars(self) | {"columns": self.columns.jsonValue(), "run_at": run_at}
        )

    @classmethod
    def from_json(cls, text: str) -> "Version":
        """Deserialize a manifest produced by :meth:`to_json`."""
        fields = json.loads(text)
        run_at = fields["run_at"] and datetime.fromisoformat(fields["run_at"])
        return cls(
            **fields
            | {"columns": StructType.fromJson(fields["columns"]), "run_at": run_at}
        )


class Table:
    """A versioned table that supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.schema}/{spec.name}"
        self._versions = self._folder("_versions")

    def current(self) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        manifest_name = self._versions.last_name("*.json")
        return (
            Version.from_json(self._versions.read_text(manifest_name))
            if manifest_name
            else None
        )

    def versions(self) -> list[Version]:
        """Return all published versions that have not been invalidated, oldest first."""
        history = []
        for manifest_name in reversed(self._versions.names()):
            history.append(Version.from_json(self._versions.read_text(manifest_name)))
            if history[-1].forgets_earlier:
                break
        return history[::-1]

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the current version, or the given version, draft or subset. The result is isolated from later writes."""
        version = version or self._stored()
        if not version.folders:
            return self.spark.sql(self.as_sql(version))
        paths = [f"{self.path}/{name}" for name in version.folders]
        if self.spec.month_column in version.columns.names:
            return self._read_by_month(version.columns, paths)
        df = self.spark.read.schema(version.columns).parquet(*paths)
        return collapse_changelog(df) if version.is_changelog else df

    def as_sql(self, version: Version | None = None) -> str:
        """Return a SQL query equivalent to :meth:`read` that any Spark session can run without this library."""
        version = version or self._stored()
        columns = ", ".join(f"`{name}`" for name in version.columns.names)
        query = f"SELECT {columns} FROM parquet.`{self.path}/{{{','.join(version.folders)}}}`"
        if not version.folders:
            null_exprs = (
                f"NULL::{field.dataType.simpleString()} AS `{field.name}`"
                for field in version.columns
            )
            query = f"SELECT {', '.join(null_exprs)} WHERE false"
        return (
            _NET_ROWS_SQL.format(changes=f"({query})")
            if version.is_changelog
            else query
        )

    def folder_sizes(self, version: Version) -> list[int]:
        """Return the size in bytes of each folder in a version."""
        return [self._folder(name).size() for name in version.folders]

    def latest(self, column: str) -> datetime | date | None:
        """Return a column's latest date or timestamp, if any. For the partition column, only one month is scanned."""
        version = self._stored()
        if column == self.spec.by_month_of:
            version = version.only(sorted(version.months() - {NO_MONTH_PARTITION})[-1:])
        return self.read(version).agg(F.max(column)).first()[0]

    def rows_per_month(self, df: DataFrame) -> dict[int, int]:
        """Count the rows of ``df`` per month partition. Unpartitioned tables use :data:`NO_MONTH_PARTITION`."""
        month = (
            self._month()
            if self.spec.by_month_of
            else lit(NO_MONTH_PARTITION).alias("month")
        )
        return dict(df.select(month).groupBy("month").count().collect())

    def draft(self, df: DataFrame, replacing: Version | None = None) -> Version:
        """Write ``df`` as a draft that overwrites the whole table, or only the ``replacing`` subset of it."""
        pii_columns = [column for column in df.columns if column.lower() in PII_COLUMNS]
        if pii_columns:
            raise PersonalDataError(
                f"{self.spec.name} must not store {', '.join(pii_columns)}"
            )
        current = self.current() or Version(0, df.schema, [])
        replacing = replacing or current
        retained_folders = [
            folder for folder in current.folders if folder not in replacing.folders
        ]
        return Version(
            replacing.number + 1, df.schema, retained_folders + self._write(df)
        )

    def draft_append(self, df: DataFrame) -> Version:
        """Write ``df`` as a draft that appends to the table. The new folders are listed last in the version."""
        current = self.current()
        return self.draft(df, replacing=current and replace(current, folders=[]))

    def draft_merge(
        self,
        batch_df: DataFrame,
        key: Sequence[str],
        merge_fn: MergeFn = upsert,
        months: Collection[int] | None = None,
    ) -> Version:
        """Merge ``batch_df`` by key into a draft, rewriting only the partitions that contain one of its keys.

        ``merge_fn(existing_df, batch_df, key)`` receives the rows of those partitions and returns their replacement. If
        it changes the schema, all partitions are rewritten so that dropped columns are physically removed.

        If the batch is already persisted and the ``months`` of its keys are known, pass them to skip both materializing
        the batch and looking up its keys.
        """
        current = self.current()
        if current is None:
            return self.draft(merge_fn(batch_df.where("false"), batch_df, key))
        with Scratch(self.spark) as scratch:
            batch_df = scratch.materialize(batch_df) if months is None else batch_df
            empty_df = self.read(replace(current, folders=[]))
            schema_unchanged = (
                merge_fn(empty_df, batch_df, key).dtypes == empty_df.dtypes
            )
            to_rewrite = (
                self._part_holding(current, batch_df, key, months)
                if schema_unchanged
                else current
            )
            return self.draft(
                merge_fn(self.read(to_rewrite), batch_df, key), replacing=to_rewrite
            )

    def publish(
        self,
        draft: Version,
        run_at: datetime | None = None,
        batch_id: int | None = None,
    ) -> Version:
        """Commit a draft. Raises ``FileExistsError`` if another version was published since the draft was started."""
        version = replace(draft, run_at=run_at, batch_id=batch_id)
        self._versions.create_text(f"{version.number:08d}.json", version.to_json())
        log.info(
            "published version %d of %s.%s",
            version.number,
            self.spec.schema,
            self.spec.name,
        )
        return version

    def unused_folders(self) -> list[str]:
        """List folders not in the current version, for a retention job to delete once no reader or draft needs them."""
        referenced, unreferenced = set(self._stored().folders), []
        for write_id in sorted(set(self._folder("").names()) - referenced):
            partitions = {
                f"{write_id}/{month}" for month in self._folder(write_id).names()
            }
            unreferenced += (
                sorted(partitions - referenced)
                if partitions & referenced
                else [write_id]
            )
        return [f"{self.path}/{folder}" for folder in unreferenced]

    def _stored(self) -> Version:
        current = self.current()
        if current is None:
            raise TableNotStoredError(
                f"{self.spec.schema}.{self.spec.name} is not stored at {self.path}"
            )
        return current

    def _read_by_month(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        """Read month partitions from different write folders, configuring Spark to treat them as one table."""
        reader = self.spark.read.options(
            basePath=self.path, ignoreInvalidPartitionPaths=True
        )
        df = reader.schema(StructType(list(schema)).add("month", "integer")).parquet(
            *paths
        )
        month_start_expr = f"if(month = {NO_MONTH_PARTITION}, NULL, make_date(int(month DIV 100), month % 100, 1))"
        return df.withColumn(self.spec.month_column, expr(month_start_expr)).drop(
            "month"
        )

    def _part_holding(
        self,
        version: Version,
        batch_df: DataFrame,
        key: Sequence[str],
        months: Collection[int] | None,
    ) -> Version:
        """Select the partitions that contain a key of ``batch_df``, plus those fragmented by earlier merges.

        The lookup reads only the key and time columns, and skips row groups outside the batch's key ranges.
        """
        if self.spec.by_month_of is None:
            return version
        if months is None:
            candidates_df = self.read(version).where(
                build_key_range_predicate(batch_df, key[0])
            )
            matched_months_df = (
                having_keys(candidates_df, batch_df, key)
                .select(self._month())
                .distinct()
            )
            months = [row.month for row in matched_months_df.collect()]
        folder_counts = Counter(map(_parse_partition_month, version.folders))
        fragmented_months = {
            month
            for month in folder_counts
            if folder_counts[month] >= FOLDERS_PER_MONTH
        }
        return version.only({*months, *fragmented_months})

    def _write(self, df: DataFrame) -> list[str]:
        write_id = uuid4().hex
        if self.spec.by_month_of is None:
            df.write.parquet(f"{self.path}/{write_id}", compression=COMPRESSION)
            return [write_id]
        with_month_df = df.select("*", self._month())
        if not self.spec.few_months_per_write and fits_broadcast(df):
            # Unlike repartitioning, rebalancing splits a skewed month across multiple tasks.
            with_month_df = with_month_df.hint("rebalance", "month")
        with_month_df.write.partitionBy("month").parquet(
            f"{self.path}/{write_id}", compression=COMPRESSION
        )
        return [f"{write_id}/{month}" for month in self._folder(write_id).names()]

    def _month(self) -> Column:
        date_expr = f"CAST({self.spec.by_month_of} AS DATE)"
        return expr(
            f"coalesce(100 * year({date_expr}) + month({date_expr}), {NO_MONTH_PARTITION}) AS month"
        )

    def _folder(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")


def _parse_partition_month(folder: str) -> int:
    return int(folder.rpartition("month=")[2])
