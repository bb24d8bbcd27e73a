"""Checks based on source extracts: SCD Type 2 history integrity and staging-to-source reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, struct

from tillhouse.history.snapshots import SNAPSHOTS, SnapshotSpec
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.merge import count_mismatches
from tillhouse.plans.tables import FEEDS, TableProvider
from tillhouse.quality.checks import RowCheck, count_failures

# Maps each staging table that has source extracts to its extract table.
EXTRACTS = {
    "stg_orders": "order_extracts",
    "stg_users": "user_extracts",
    "stg_products": "product_extracts",
}

# Violation predicate for each rule. Overlapping versions make a point-in-time join double-count facts in the overlap.
HISTORY_VIOLATION_CONDITIONS = {
    "ends_after_start": "valid_from IS NULL OR valid_to <= valid_from",
    "no_overlap": "previous IS NOT NULL AND (previous.valid_to IS NULL OR previous.valid_to > valid_from)",
    "opens_on_change": "previous.valid_to = valid_from AND previous.tracked = tracked",
}


def check_history_integrity(tables: TableProvider) -> DataFrame:
    """Count the checked and failing versions for each history table and rule in :data:`HISTORY_VIOLATION_CONDITIONS`."""
    checks = [
        RowCheck(name=rule, model=name, fails=sql)
        for name in SNAPSHOTS
        for rule, sql in HISTORY_VIOLATION_CONDITIONS.items()
    ]
    failures_df = count_failures(
        lambda name: _with_previous_version(tables(name), SNAPSHOTS[name]), checks
    )
    return failures_df.select("check_name", "model", "checked_rows", "failing_rows")


def staging_against_extracts(tables: TableProvider) -> DataFrame:
    """Count mismatches per staging table and column against the latest extract, cleaned with the same rules.

    The raw feeds do not capture deletes, and a merge may have missed an update. An extract is a full copy of the
    source table, so it reveals both.
    """

    def reconcile_table(name: str) -> DataFrame:
        feed = FEEDS[name]
        extracts_df = tables(EXTRACTS[name])
        latest_df = extracts_df.where(
            col("extracted_at") == extracts_df.agg(F.max("extracted_at")).scalar()
        )
        missing_columns = [
            column
            for column in tables(feed.source).columns
            if column not in extracts_df.columns
        ]
        cleaned_df = feed.clean(
            latest_df.withColumns(dict.fromkeys(missing_columns, lit(None)))
        ).drop(*missing_columns)
        mismatches_df = count_mismatches(
            tables(name), cleaned_df.distinct(), [feed.key]
        )
        return mismatches_df.select(lit(name).alias("model"), "*")

    return union_by_name(map(reconcile_table, EXTRACTS))


def _with_previous_version(history_df: DataFrame, snapshot: SnapshotSpec) -> DataFrame:
    """Add the previous version of the same key to each row. A window partition has at most one version per extract."""
    previous = lag(struct("valid_to", "tracked")).over(
        Window.partitionBy(snapshot.key).orderBy("valid_from")
    )
    return history_df.withColumn("tracked", struct(*snapshot.tracked)).withColumn(
        "previous", previous
    )
