"""Deduplicate DataFrames by key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class DedupeOrder:
    """Sort order that determines which row to keep for each key.

    Rows are sorted by the ``smallest`` columns (ascending, nulls first), then by the ``latest`` timestamps (descending,
    nulls last). Ties are broken by the selected value columns in order (ascending, nulls last), so the result is
    deterministic regardless of input order.
    """

    smallest: tuple[str, ...] = ()
    latest: tuple[str, ...] = ()


def first_by_ranking(
    rows: DataFrame, key: Sequence[str], values: Sequence[str], precedence: DedupeOrder
) -> DataFrame:
    """Deduplicate with ``row_number``, returning the ``key`` and ``values`` columns of the first row per key.

    Spark applies the window group limit both before and after the shuffle, so a heavily duplicated key sends only
    one row per task to its reducer.
    """
    sort_exprs = [
        *precedence.smallest,
        *(f"{column} DESC" for column in precedence.latest),
    ]
    sort_exprs += [
        f"{column} NULLS LAST"
        for column in values
        if column not in precedence.smallest + precedence.latest
    ]
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {', '.join(sort_exprs)})"
    return (
        rows.selectExpr(*key, *values, f"{row_number_expr} AS _position")
        .where("_position = 1")
        .drop("_position")
    )


def first_by_minimum(
    rows: DataFrame, key: Sequence[str], values: Sequence[str], precedence: DedupeOrder
) -> DataFrame:
    """Deduplicate like :func:`first_by_ranking` using ``min(struct(...))``, which also pre-aggregates before the shuffle.

    This is slightly slower, but when a query only checks whether a key exists, Spark prunes the aggregate and skips
    reading and cleaning all other columns. That makes it a good fit for dimension tables.
    """
    sort_exprs = [f"{column} AS _{column}" for column in precedence.smallest]
    sort_exprs += [
        f"{column} IS NULL, TIMESTAMP_NTZ '1970-01-01' - {column}"
        for column in precedence.latest
    ]
    sort_exprs += [f"{column} IS NULL, {column}" for column in values]
    deduplicated_df = rows.groupBy(*key).agg(
        expr(f"min(struct({', '.join(sort_exprs)})) AS _first")
    )
    return deduplicated_df.selectExpr(*key, *(f"_first.{column}" for column in values))
