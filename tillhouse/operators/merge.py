"""Operators for merging and diffing two snapshots of a keyed table. All key comparisons are null-safe."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, floor, inline, lit, xxhash64
from pyspark.sql.types import AtomicType, IntegralType, NumericType, StructField

from tillhouse.functions.money import MONEY_TYPE, total
from tillhouse.functions.times import timestamp_literal

CHANGED_AT = "changed_at"

# A batch's keys are grouped into equal-width buckets, which are then merged into at most MAX_KEY_RANGES ranges.
NUM_KEY_BUCKETS = 4096
MAX_KEY_RANGES = 32

# A merge strategy: takes the stored rows, a batch and the key columns, and returns the rows that replace the stored ones.
MergeFn = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def having_keys(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``others`` (left semi join)."""
    return rows.alias("old").join(
        others.select(*key).alias("new"),
        F.expr(_null_safe_equals_sql(key)),
        "left_semi",
    )


def without_keys(rows: DataFrame, others: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``others`` (left anti join)."""
    return rows.alias("old").join(
        others.select(*key).alias("new"),
        F.expr(_null_safe_equals_sql(key)),
        "left_anti",
    )


def build_key_range_predicate(batch: DataFrame, column: str) -> Column:
    """Build a range predicate that covers all values of ``column`` in ``batch`` and can be pushed down to Parquet.

    Min/max statistics let the scan skip files, row groups and pages outside the ranges. Integer columns are split at
    their widest gaps, so one late-arriving row does not extend a range over the whole history. Dates and strings use a
    single range.
    """
    value, bucket = col(column), lit(0)
    if isinstance(batch.schema[column].dataType, IntegralType):
        span = batch.agg(
            F.max(value).cast("double") - F.min(value).cast("double")
        ).scalar()
        bucket = floor(value / (span / NUM_KEY_BUCKETS + 1))
    buckets = batch.select(value, bucket.alias("_cell")).groupBy(
        "_cell", value.isNull()
    )
    bounds = [row[-2:] for row in buckets.agg(F.min(value), F.max(value)).collect()]
    ranges = sorted(bound for bound in bounds if bound[0] is not None)

    split_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )[: MAX_KEY_RANGES - 1]
    segments = pairwise(sorted({0, *split_indices, len(ranges)}))
    predicates = (
        value.between(ranges[start][0], ranges[end - 1][1]) for start, end in segments
    )
    return reduce(or_, predicates, value.isNull() & (len(ranges) < len(bounds)))


def build_changelog(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union the old rows as retractions (``weight`` -1) with the new rows as insertions (``weight`` +1)."""
    return after.selectExpr("*", "1L AS weight").unionByName(
        before.selectExpr("*", "-1L AS weight")
    )


def cancel_out(changes: DataFrame) -> DataFrame:
    """Sum the ``weight`` of identical rows and drop those whose insertions and retractions net to zero."""
    return net(changes, [column for column in changes.columns if column != "weight"])


def collapse_changelog(changes: DataFrame) -> DataFrame:
    """Return the rows with a positive net weight, without the ``weight`` column."""
    return cancel_out(changes).where("weight > 0").drop("weight")


def upsert(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into ``stored``, replacing rows with matching keys and inserting the rest. No key is deleted.

    The result has the batch's schema, even if the batch is empty: added columns are null in retained rows, and removed
    columns are dropped. The batch is read twice; if it has few keys, the stored rows are not shuffled.
    """
    return without_keys(_conform_to_schema(stored, batch), batch, key).unionByName(
        batch
    )


def upsert_tracking_changes(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    now: datetime,
    ignoring: Sequence[str] = (),
) -> DataFrame:
    """Upsert like :func:`upsert`, recording in ``changed_at`` when each row was inserted or last changed.

    Both sides must have one row per key. Columns in ``ignoring``, such as a load timestamp, are overwritten but
    excluded from change detection.
    """
    timestamped_batch = batch.withColumn(CHANGED_AT, timestamp_literal(now))
    joined = _full_outer_join(
        _conform_to_schema(stored, timestamped_batch), timestamped_batch, key
    )
    is_equal = _null_safe_equals_sql(
        [column for column in batch.columns if column not in ignoring]
    )
    is_changed = f"new._present AND (old._present IS NULL OR NOT ({is_equal}))"
    changed_at = f"if({is_changed}, new.{CHANGED_AT}, old.{CHANGED_AT}) AS {CHANGED_AT}"
    return joined.selectExpr(*map(_prefer_new_value_sql, batch.columns), changed_at)


def add_up(stored: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the measures in ``batch`` to the stored measures by key, using :func:`net`."""
    return net(stored.select(*batch.columns).unionByName(batch), key)


def net(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Sum the numeric measures by key and drop keys whose sums are all zero. Measures may be negative or null.

    Non-numeric columns outside the key, such as a load timestamp, are aggregated with ``max``.
    """

    def sum_measure(field: StructField) -> Column:
        sum_expr = (
            total(field.name)
            if field.dataType.simpleString() == MONEY_TYPE
            else F.sum(field.name)
        )
        return coalesce(sum_expr, lit(0)).cast(field.dataType).alias(field.name)

    value_fields = [field for field in entries.schema if field.name not in key]
    measure_fields = [
        field for field in value_fields if isinstance(field.dataType, NumericType)
    ]
    max_exprs = [
        F.max(field.name).alias(field.name)
        for field in value_fields
        if field not in measure_fields
    ]
    aggregated = entries.groupBy(*key).agg(
        *map(sum_measure, measure_fields), *max_exprs
    )
    return aggregated.where(
        " OR ".join(f"{field.name} <> 0" for field in measure_fields)
    )


def count_differences(
    old: DataFrame, new: DataFrame, key: Sequence[str], ignoring: Sequence[str] = ()
) -> DataFrame:
    """Return one row with the counts of added, removed, changed and unchanged keys, using the schema of ``new``.

    Rows are reduced to their key, nested values and a 96-bit hash of the other values, so wide rows are cheap to
    shuffle. Keys are matched exactly; a change is missed only if the old and new hashes of the same key collide.
    """
    old_hashed, new_hashed = (
        _hash_rows(df, key, ignoring) for df in (_conform_to_schema(old, new), new)
    )
    in_old = col("old._present").isNotNull()
    in_new = col("new._present").isNotNull()
    is_equal = F.expr(_null_safe_equals_sql(new_hashed.columns))
    return _full_outer_join(old_hashed, new_hashed, key).agg(
        count_if(~in_old).alias("added_rows"),
        count_if(~in_new).alias("removed_rows"),
        count_if(in_old & in_new & ~is_equal).alias("changed_rows"),
        count_if(in_old & in_new & is_equal).alias("unchanged_rows"),
    )


def count_mismatches(
    actual: DataFrame, expected: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Count the missing, surplus, compared and differing rows in ``actual`` for each non-key column of ``expected``."""
    in_actual = "old._present IS NOT NULL"
    in_expected = "new._present IS NOT NULL"
    count_exprs = (
        f"""struct('{column}' AS column_name,
            count_if(NOT {in_actual}) AS missing_rows, count_if(NOT {in_expected}) AS surplus_rows,
            count_if({in_actual} AND {in_expected}) AS compared_rows,
            count_if({in_actual} AND {in_expected} AND NOT {_null_safe_equals_sql([column])}) AS differing_rows)"""
        for column in expected.columns
        if column not in key
    )
    return (
        _full_outer_join(actual, expected, key)
        .selectExpr(f"array({', '.join(count_exprs)}) AS lines")
        .select(inline("lines"))
    )


def _conform_to_schema(rows: DataFrame, reference: DataFrame) -> DataFrame:
    """Cast ``rows`` to the schema of ``reference``, filling missing columns with nulls and dropping extra ones."""
    if rows.dtypes == reference.dtypes:
        return rows
    return rows.select(
        *(
            (col(field.name) if field.name in rows.columns else lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in reference.schema
        )
    )


def _hash_rows(
    rows: DataFrame, key: Sequence[str], ignoring: Sequence[str]
) -> DataFrame:
    """Select the key, two independent hashes of the atomic columns, and the nested columns unhashed.

    Spark's hash functions skip nulls, so each value is preceded by a null indicator. This would not cover nulls inside
    nested values.
    """
    value_fields = [
        field for field in rows.schema if field.name not in (*key, *ignoring)
    ]
    atomic_columns = [
        col(f"`{field.name}`")
        for field in value_fields
        if isinstance(field.dataType, AtomicType)
    ]
    nested_columns = [
        f"`{field.name}`"
        for field in value_fields
        if not isinstance(field.dataType, AtomicType)
    ]
    hash_inputs = [
        expr for column in atomic_columns for expr in (column.isNull(), column)
    ] or [lit(0)]
    return rows.select(
        *key,
        *nested_columns,
        xxhash64(*hash_inputs).alias("_xxhash"),
        F.hash(*hash_inputs).alias("_murmur"),
    )


def _full_outer_join(old: DataFrame, new: DataFrame, key: Sequence[str]) -> DataFrame:
    """Full outer join on ``key``; ``_present`` is null on the side that has no matching row."""
    marked_old, marked_new = (df.withColumn("_present", lit(True)) for df in (old, new))
    return marked_old.alias("old").join(
        marked_new.alias("new"), F.expr(_null_safe_equals_sql(key)), "full_outer"
    )


def _null_safe_equals_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"old.`{column}` <=> new.`{column}`" for column in columns)


def _prefer_new_value_sql(column: str) -> str:
    return f"if(new._present, new.`{column}`, old.`{column}`) AS `{column}`"
