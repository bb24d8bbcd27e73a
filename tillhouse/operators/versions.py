"""Type 2 slowly changing dimensions (SCD2), built from full extracts of a table.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), which is null while the version is open.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    lag,
    last,
    lead,
    least,
    lit,
    md5,
    min_by,
    sequence,
    struct,
    when,
)

from tillhouse.functions.times import timestamp_literal, timestamp_array_literal
from tillhouse.operators.frames import labels, union_by_name
from tillhouse.operators.lookup import join_dimensions

# The 64 bits of a bigint, minus the sign bit and one carry bit.
EXTRACTS_PER_MASK = 62


def apply_extracts(
    open_versions: DataFrame | None,
    extracts: DataFrame,
    extract_times: Sequence[datetime],
    key: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Apply full extracts to an SCD2 history, with the same result as applying them one at a time.

    An extract opens a version for each key that has no open version or has changed in a tracked column. It closes the
    versions that are superseded or whose key is missing from the extract. Untracked columns keep the values they had
    when the version was opened.

    Args:
        open_versions: The currently open versions, or ``None`` for the initial load. The result replaces these rows;
            closed versions are immutable, so they are not needed.
        extracts: Rows with an ``extracted_at`` column. Rows with the same key and time must be exact duplicates.
        extract_times: The extract timestamps in ascending order, all later than any timestamp in the history.
    """
    value_columns = [column for column in extracts.columns if column != "extracted_at"]
    existing_dfs = (
        [open_versions.drop("scd_id", "updated_at", "valid_to")]
        if open_versions is not None
        else []
    )
    if len(extract_times) == 1:
        versions = _apply_single_extract(
            existing_dfs, extracts, extract_times[0], key, tracked_columns
        )
    else:
        versions = _apply_multiple_extracts(
            existing_dfs, extracts, extract_times, key, tracked_columns
        )
    legacy_columns = [
        column
        for column in versions.columns
        if column not in (*value_columns, "valid_from", "valid_to")
    ]
    return versions.select(
        *value_columns,
        *legacy_columns,
        md5(concat_ws("|", key, "valid_from")).alias("scd_id"),
        col("valid_from").alias("updated_at"),
        "valid_from",
        "valid_to",
    )


def as_of(
    facts: DataFrame, history: DataFrame, key: str, time_column: str, spread_by: str
) -> DataFrame:
    """Point-in-time join each fact to the version of its key valid at ``time_column``, or to nulls if there is none.

    This is an equi-join on the key, so each fact is compared only with the versions of its own key, at most one per
    extract. See :func:`~tillhouse.operators.lookup.join_dimensions` for ``spread_by``.
    """
    validity_condition = f"valid_from <= {time_column} AND (valid_to IS NULL OR {time_column} < valid_to)"
    return join_dimensions(
        facts, {key: history}, spread_by, how="left", condition=validity_condition
    )


def count_changes_per_run(
    history: DataFrame, extract_times: Sequence[datetime], key: str
) -> DataFrame:
    """Count the new, changed, unchanged and deleted keys at each extract time of an SCD2 history."""
    events = history.selectExpr(
        key, "stack(2, valid_from, 1, 0, valid_to, 0, 1) AS (run_at, opened, closed)"
    )
    per_key = (
        events.where("run_at IS NOT NULL")
        .groupBy(key, "run_at")
        .agg(*_sum_columns("opened", "closed"))
    )
    all_runs = labels(
        history.sparkSession,
        ({"run_at": time} for time in extract_times),
        "run_at timestamp_ntz",
    )
    per_run = (
        union_by_name(
            [per_key.withColumn("changed", least("opened", "closed")), all_runs]
        )
        .groupBy("run_at")
        .agg(*_sum_columns("opened", "closed", "changed"))
    )
    # The unpartitioned window is safe because there is only one row per extract.
    cumulative_opened, cumulative_closed = (
        F.sum(column).over(Window.orderBy("run_at")) for column in ("opened", "closed")
    )
    return per_run.select(
        "run_at",
        (col("opened") - col("changed")).alias("new_keys"),
        col("changed").alias("changed_keys"),
        (cumulative_opened - cumulative_closed - col("opened")).alias("unchanged_keys"),
        (col("closed") - col("changed")).alias("deleted_keys"),
        cumulative_opened.alias("stored_versions"),
    )


def _apply_single_extract(
    existing_dfs: Sequence[DataFrame],
    extract: DataFrame,
    extract_time: datetime,
    key: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Apply one extract (the daily load) in a single aggregation, grouping rows and open versions by key and tracked values.

    Each group keeps the values of its earliest row, and is closed at ``extract_time`` unless it has a row in the extract.
    """
    combined = union_by_name(
        [extract.withColumnRenamed("extracted_at", "valid_from"), *existing_dfs]
    )
    earliest_values = [
        min_by(column, "valid_from").alias(column)
        for column in combined.columns
        if column not in (key, *tracked_columns)
    ]
    valid_to = when(
        F.max("valid_from") < timestamp_literal(extract_time),
        timestamp_literal(extract_time),
    )
    return combined.groupBy(key, *tracked_columns).agg(
        *earliest_values, valid_to.alias("valid_to")
    )


def _apply_multiple_extracts(
    existing_dfs: Sequence[DataFrame],
    extracts: DataFrame,
    extract_times: Sequence[datetime],
    key: str,
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Backfill several extracts in one pass. A key has at most one interval per extract, which bounds the window size."""
    first_time = timestamp_literal(min(extract_times, default=None))
    intervals = union_by_name(
        [
            _collapse_consecutive_extracts(extracts, extract_times),
            *(df.withColumn("_until", first_time) for df in existing_dfs),
        ]
    )

    key_window = Window.partitionBy(key).orderBy("valid_from")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = struct(*tracked_columns)
    previous_until = lag("_until").over(key_window)
    is_continuation = previous_until.eqNullSafe(col("valid_from")) & lag(
        tracked_values
    ).over(key_window).eqNullSafe(tracked_values)
    version_starts = intervals.withColumns(
        {
            "_continues": is_continuation,
            "_previous_until": previous_until,
            "_last_until": last("_until").over(unbounded_window),
        }
    ).where("NOT _continues")

    # A version ends with its last interval: the one before the next version starts, or else the key's final interval.
    valid_to = coalesce(lead("_previous_until").over(key_window), "_last_until")
    return version_starts.select(
        *(column for column in intervals.columns if column != "_until"),
        valid_to.alias("valid_to"),
    )


def _collapse_consecutive_extracts(
    extracts: DataFrame, extract_times: Sequence[datetime]
) -> DataFrame:
    """Collapse identical rows in consecutive extracts into intervals (gaps and islands).

    ``valid_from`` is the interval's first extract and ``_until`` is the extract after its last, if any. Most rows are
    identical in every extract, so one aggregation builds a bitmask of the extracts that contain each row, and each run
    of set bits becomes an interval.
    """
    value_columns = [column for column in extracts.columns if column != "extracted_at"]
    times_array = timestamp_array_literal(extract_times)
    masks = (
        extracts.withColumn(
            "_number", array_position(times_array, col("extracted_at")).cast("int") - 1
        )
        .groupBy(
            *value_columns, expr(f"_number - _number % {EXTRACTS_PER_MASK} AS _offset")
        )
        .agg(expr(f"bit_or(shiftleft(1L, _number % {EXTRACTS_PER_MASK})) AS _seen"))
    )
    bit_index = explode(
        sequence(lit(0), lit(min(len(extract_times), EXTRACTS_PER_MASK)))
    )
    interval_starts = masks.withColumn("_bit", bit_index).where(
        "getbit(_seen & ~shiftleft(_seen, 1), _bit) = 1"
    )
    # Adding the lowest bit of a run of set bits carries through the whole run and clears only those bits.
    start_index = expr("_offset + _bit")
    length = expr("bit_count(_seen & ~(_seen + shiftleft(1L, _bit)))")
    return interval_starts.select(
        *value_columns,
        get(times_array, start_index).alias("valid_from"),
        get(times_array, start_index + length).alias("_until"),
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [coalesce(F.sum(column), lit(0)).alias(column) for column in columns]
