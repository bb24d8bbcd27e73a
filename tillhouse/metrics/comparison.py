"""Prior-period date alignment for month-over-month growth.

A slice covers a *span* of consecutive days: its period intersected with the filtered date range. The same rules apply
whether the span comes from a time grain or a filter:

- A span of whole calendar months is compared with the same number of whole months, starting one month earlier.
- Any other span, such as a day or a week, is compared with the same number of days, starting on the same day of the
  previous month, clamped to that month's last day.

Day of week is treated as a regular attribute, like brand, so Mondays in June are compared with Mondays in May.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    date_add,
    datediff,
    day,
    inline,
    last_day,
    lit,
    struct,
    when,
)

from tillhouse.functions.times import month_starts, period_end, period_start
from tillhouse.metrics.filters import Days

# Maps each time part to the grain that determines its span boundaries.
SPAN_GRAINS = {
    **{grain: grain for grain in ("day", "week", "month", "quarter", "year")},
    "month_of_year": "month",
    "quarter_of_year": "quarter",
}

_MONTH_LENGTHS = range(28, 32)


def with_month_before(days: Days) -> Days:
    """Extend a date range back to the start of the previous month so that it includes all comparison dates."""
    return (
        days
        if days.first == date.min
        else Days(month_starts(days.first, 2)[0], days.last)
    )


def expand_to_comparison_days(
    daily_totals: DataFrame,
    date_column: str,
    grains: Collection[str],
    date_ranges: Sequence[Days],
) -> DataFrame:
    """Return the daily totals, plus a copy with ``months_back`` = 1 for each later date that is compared with them.

    ``date_column`` is replaced with the reporting date, and the original date is kept in ``true_day``. Several dates
    can share a comparison date: for example, 28 to 31 March are all compared with 28 February.
    """
    report_date = col(date_column)
    source_date = col("true_day")
    candidates = [
        (source_date, 0, None),
        (add_months(source_date, 1), 1, True),
        *(
            (date_add(source_date, month_length), 1, False)
            for month_length in _MONTH_LENGTHS
        ),
    ]
    candidate_array = array(
        *(
            struct(*map(lit, candidate)).cast("struct<a: date, b: int, c: boolean>")
            for candidate in candidates
        )
    )
    candidates_df = daily_totals.withColumnRenamed(date_column, "true_day").select(
        "*",
        inline(candidate_array).alias(date_column, "months_back", "by_whole_months"),
    )

    def get_range_bound(bound_index: int) -> Column:
        bounded_ranges = (
            date_range
            for date_range in date_ranges
            if date_range[bound_index] not in (date.min, date.max)
        )
        return coalesce(
            *(
                when(date_range.hold(report_date), date_range[bound_index])
                for date_range in bounded_ranges
            ),
            lit(None).cast("date")
        )

    span_start = array_max(
        array(
            get_range_bound(0), *(period_start(report_date, grain) for grain in grains)
        )
    )
    span_end = array_min(
        array(get_range_bound(1), *(period_end(report_date, grain) for grain in grains))
    )
    is_whole_months = coalesce(
        (day(span_start) == 1) & (span_end == last_day(span_end)), lit(True)
    )
    anchor_date = coalesce(span_start, span_end)
    has_expected_offset = datediff(report_date, source_date) == datediff(
        anchor_date, add_months(anchor_date, -1)
    )
    is_match = when(is_whole_months, col("by_whole_months")).otherwise(
        ~col("by_whole_months") & has_expected_offset
    )
    return candidates_df.where(
        (col("months_back") == 0) | (report_date.isNotNull() & is_match)
    )
