"""Helpers for creating and combining DataFrames in reports."""

import json
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, from_json, inline, lit


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def labels(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from static rows, such as a report's row labels.

    The rows are embedded in the query plan as a literal, because ``createDataFrame`` would start Python workers.
    """
    rows_json = json.dumps(list(rows), default=lambda value: value.isoformat())
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), f"array<struct<{schema}>>"))
    )


def count_rows_per_frame(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Return the ``row_count`` of each DataFrame, with its name in ``label_column``."""
    return union_by_name(
        df.agg(lit(name).alias(label_column), count("*").alias("row_count"))
        for name, df in dfs.items()
    )
