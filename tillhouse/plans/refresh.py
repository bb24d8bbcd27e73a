"""Refresh strategies for updating an existing table. None of them deletes rows."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit

from tillhouse.functions.times import timestamp_literal
from tillhouse.models.staging import WRITTEN_AT_COLUMN
from tillhouse.operators.merge import CHANGED_AT, upsert, upsert_tracking_changes
from tillhouse.settings import Run
from tillhouse.storage import Table, Version
from tillhouse.storage.scratch import Scratch

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class RefreshInput:
    """The input rows for a refresh strategy and, if they are a stored table's current version, that table."""

    rows: DataFrame
    table: Table | None = None

    def after(self, column: str, cutoff: datetime) -> DataFrame:
        """Return rows with ``column`` after ``cutoff``, pruning earlier months if the table is partitioned by it."""
        df = self.rows
        if self.table and self.table.spec.by_month_of == column:
            df = self.table.read(self.table.current().since(cutoff))
        return df.where(col(column) > timestamp_literal(cutoff))


class RefreshStrategy(ABC):
    """Base class for strategies that select input rows, apply ``transform`` and merge the result into a table."""

    def in_full(self, df: DataFrame, run: Run) -> DataFrame:
        """Return the rows to write on an initial build or a full refresh."""
        return df

    @abstractmethod
    def draft(
        self,
        table: Table,
        key: str,
        source: RefreshInput,
        transform: Transform,
        run: Run,
    ) -> Version:
        """Draft the next version of an existing table."""


@dataclass(frozen=True)
class IncrementalRefresh(RefreshStrategy):
    """Upsert input rows created after the table's watermark minus the run's lookback window.

    Spark does not push ``timestamp_ntz`` filters down to Parquet, so stored inputs are pruned by month partition.
    Creation times do not change when a row is updated, so late-arriving rows and updates outside the lookback window
    are missed until a full refresh.
    """

    source_column: str
    stored_column: str

    def draft(
        self,
        table: Table,
        key: str,
        source: RefreshInput,
        transform: Transform,
        run: Run,
    ) -> Version:
        watermark = table.latest(self.stored_column)
        df = source.rows
        if watermark is not None:
            df = source.after(
                self.source_column, watermark - timedelta(days=run.lookback_days)
            )
        return table.draft_merge(transform(df), [key])


@dataclass(frozen=True)
class RecentMonthsRefresh(RefreshStrategy):
    """Recompute all months starting ``months`` before the latest stored month. The key must be the month column."""

    months: int

    def draft(
        self,
        table: Table,
        key: str,
        source: RefreshInput,
        transform: Transform,
        run: Run,
    ) -> Version:
        latest_month = table.latest(key)
        if latest_month is None:
            return table.draft_merge(transform(source.rows), [key])
        month_col = col(key)
        start_month = add_months(lit(latest_month), -self.months)
        with Scratch(table.spark) as scratch:
            # Read one extra month, because the oldest rewritten month is compared with the preceding one. If the extra
            # month had no sales, the preceding month with data could be any earlier one, so read the full history.
            recomputed_df = scratch.materialize(
                transform(source.rows.where(month_col >= add_months(start_month, -1)))
            )
            if recomputed_df.where(month_col < start_month).isEmpty():
                recomputed_df = scratch.materialize(transform(source.rows))
            return table.draft(
                upsert(
                    table.read(), recomputed_df.where(month_col >= start_month), [key]
                )
            )


@dataclass(frozen=True)
class RecomputeRefresh(RefreshStrategy):
    """Recompute all rows and track each row's last change in ``changed_at``, for consumers that sync incrementally."""

    def in_full(self, df: DataFrame, run: Run) -> DataFrame:
        return df.withColumn(CHANGED_AT, timestamp_literal(run.at))

    def draft(
        self,
        table: Table,
        key: str,
        source: RefreshInput,
        transform: Transform,
        run: Run,
    ) -> Version:
        return table.draft(
            upsert_tracking_changes(
                table.read(), transform(source.rows), [key], run.at, [WRITTEN_AT_COLUMN]
            )
        )
