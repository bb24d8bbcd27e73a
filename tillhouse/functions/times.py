"""Timestamp and calendar period helpers.

All timestamps are timezone-naive UTC (``TIMESTAMP_NTZ``). Nothing here casts to Spark's timezone-aware timestamp type,
so results do not depend on the session or system time zone.
"""

from calendar import monthrange
from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    expr,
    lit,
    month,
    trunc,
    year,
)

GRAINS = ("day", "week", "month", "quarter", "year")
MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal; ``lit`` would interpret a ``datetime`` in the system time zone."""
    return expr(
        "CAST(NULL AS TIMESTAMP_NTZ)"
        if timestamp is None
        else f"TIMESTAMP_NTZ '{timestamp}'"
    )


def timestamp_array_literal(timestamps: Iterable[datetime]) -> Column:
    """Return a literal array of ``TIMESTAMP_NTZ`` values."""
    return lit([timestamp.isoformat() for timestamp in timestamps]).cast(
        "array<timestamp_ntz>"
    )


def period_start(day: Column, grain: str) -> Column:
    """Return the first day of the calendar period containing ``day``. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(
            f"unknown time grain {grain!r}; choose from {', '.join(GRAINS)}"
        )
    return day if grain == "day" else trunc(day, grain)


def period_end(day: Column, grain: str) -> Column:
    """Return the last day of the calendar period containing ``day``."""
    start = period_start(day, grain)
    if grain in MONTHS_PER_GRAIN:
        return date_sub(add_months(start, MONTHS_PER_GRAIN[grain]), 1)
    return date_add(start, 6) if grain == "week" else day


def period_bounds(day: date, grain: str) -> tuple[date, date]:
    """Return the first and last day of the calendar period containing a Python ``date``."""
    if grain in MONTHS_PER_GRAIN:
        first_month = day.month - (day.month - 1) % MONTHS_PER_GRAIN[grain]
        last_month = first_month + MONTHS_PER_GRAIN[grain] - 1
        return date(day.year, first_month, 1), date(
            day.year, last_month, monthrange(day.year, last_month)[1]
        )
    monday = day - timedelta(days=day.weekday())
    return (monday, monday + timedelta(days=6)) if grain == "week" else (day, day)


def full_days_between(start: Column, end: Column) -> Column:
    """Count the full 24-hour periods from ``start`` to ``end``, truncating toward zero."""
    return (end - start).cast("interval day").cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end``, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates."""
    return ((year(end) - year(start)) * 12 + month(end) - month(start)).cast("bigint")


def month_starts(end_date: date, count: int) -> list[date]:
    """Return the start dates of ``count`` consecutive months, ascending, ending with the month of ``end_date``."""
    end_index = end_date.year * 12 + end_date.month
    return [
        date(index // 12, index % 12 + 1, 1)
        for index in range(end_index - count, end_index)
    ]
