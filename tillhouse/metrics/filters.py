"""Metric request filters. Time filters are resolved to date ranges for partition pruning and row group skipping."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillhouse.functions.times import GRAINS, period_bounds
from tillhouse.metrics.definitions import TimeDimension
from tillhouse.metrics.dimensions import Dimension, MetricRequestError

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Between:
    """An inclusive range filter from ``least`` to ``greatest``. ``None`` leaves that side unbounded."""

    least: object = None
    greatest: object = None


class Days(NamedTuple):
    """An inclusive date range from ``first`` to ``last``. ``date.min`` and ``date.max`` mean unbounded."""

    first: date = date.min
    last: date = date.max

    def hold(self, date_col: Column) -> Column:
        """Return a predicate that is true when the date falls within this range."""
        return matches(
            date_col,
            Between(
                *(None if bound in (date.min, date.max) else bound for bound in self)
            ),
        )


class Filter(NamedTuple):
    """A dimension and the value, list of values or :class:`Between` range it must match."""

    dimension: Dimension
    wanted: object

    def condition(self) -> Column:
        """Return a predicate that is true for rows that pass this filter."""
        return matches(self.dimension.value(), self.wanted)


def matches(column: Column, filter_value: object) -> Column:
    """Return a predicate matching a column against a value, list or :class:`Between` range. ``None`` matches null."""
    if isinstance(filter_value, Between):
        meets_lower_bound = (
            column.isNotNull()
            if filter_value.least is None
            else column >= filter_value.least
        )
        return (
            meets_lower_bound
            if filter_value.greatest is None
            else meets_lower_bound & (column <= filter_value.greatest)
        )
    is_in_list = column.isin(
        [value for value in _as_list(filter_value) if value is not None]
    )
    return (
        is_in_list | column.isNull() if None in _as_list(filter_value) else is_in_list
    )


def resolve_date_ranges(filters: Iterable[Filter]) -> list[Days]:
    """Intersect a time dimension's grain filters into non-overlapping, non-adjacent date ranges."""
    date_ranges = [Days()]
    for dimension, filter_value in filters:
        if dimension.time_part in GRAINS:
            bounds = (
                [(filter_value.least, filter_value.greatest)]
                if isinstance(filter_value, Between)
                else _as_bounds(filter_value)
            )
            filter_ranges = [
                _period_bounds_to_date_range(lower, upper, dimension.time_part)
                for lower, upper in bounds
            ]
            date_ranges = _merge_ranges(
                Days(max(a.first, b.first), min(a.last, b.last))
                for a in date_ranges
                for b in filter_ranges
            )
    return date_ranges


def build_pushdown_predicate(
    time_dimension: TimeDimension, filters: Sequence[Filter], ranges: Iterable[Days]
) -> Column:
    """Build a pushdown predicate for the ranges on the date and partition columns, keeping nulls if all filters do."""
    ranges = _merge_ranges(ranges)
    include_nulls = all(None in _as_list(filter_value) for _, filter_value in filters)

    def build_range_predicate(column: str, date_ranges: Iterable[Days]) -> Column:
        return reduce(
            or_,
            (date_range.hold(col(column)) for date_range in date_ranges),
            col(column).isNull() & include_nulls,
        )

    month_ranges = (
        Days(date_range.first.replace(day=1), date_range.last) for date_range in ranges
    )
    return build_range_predicate(time_dimension.column, ranges) & (
        build_range_predicate(time_dimension.month_column, month_ranges)
        if time_dimension.month_column
        else True
    )


def _as_list(filter_value: object) -> list:
    return (
        list(filter_value)
        if isinstance(filter_value, (list, tuple, set, frozenset))
        else [filter_value]
    )


def _as_bounds(filter_value: object) -> list[tuple[object, object]]:
    return [(value, value) for value in _as_list(filter_value) if value is not None]


def _period_bounds_to_date_range(lower: object, upper: object, grain: str) -> Days:
    """Return the date range covering all periods whose start date is within the bounds."""
    return Days(
        (
            date.min
            if lower is None
            else period_bounds(_parse_date(lower) - ONE_DAY, grain)[1] + ONE_DAY
        ),
        date.max if upper is None else period_bounds(_parse_date(upper), grain)[1],
    )


def _parse_date(value: object) -> date:
    try:
        return date.fromisoformat(str(value))
    except ValueError:
        raise MetricRequestError(
            f"a filter on time takes dates such as 2025-03-01, not {value!r}"
        ) from None


def _merge_ranges(ranges: Iterable[Days]) -> list[Days]:
    merged = []
    for date_range in sorted(
        date_range for date_range in ranges if date_range.first <= date_range.last
    ):
        if merged and date_range.first - merged[-1].last <= ONE_DAY:
            merged[-1] = Days(merged[-1].first, max(merged[-1].last, date_range.last))
        else:
            merged.append(date_range)
    return merged
