"""Helpers for building small DataFrames and comparing them with expected rows or DuckDB query results."""

from collections import Counter, namedtuple
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.schemas import SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

Shuffle = namedtuple("Shuffle", "rows bytes partitions")


def create_dataframe(spark, schema, data):
    """Create a DataFrame from tuples. Arrow embeds the rows in the plan, which avoids starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def rows(df, *columns):
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def to_multiset(*tuples):
    return Counter(tuples)


def run_sql(sql, source_dir):
    """Run a DuckDB query on the source tables and return its columns (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.execute(sql)
        columns = [
            (name, SPARK_TYPES.get(str(dtype), str(dtype).lower()))
            for name, dtype, *_ in result.description
        ]
        return columns, result.fetchall()


def assert_matches_sql(df, sql, source_dir):
    columns, expected = run_sql(sql, source_dir)
    assert df.dtypes == columns
    actual = rows(df)
    if all(dtype != "double" for _, dtype in columns):
        assert actual == Counter(expected)
        return
    assert actual.total() == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual.elements(), key=_non_float_sort_key),
        sorted(expected, key=_non_float_sort_key),
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _non_float_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def scan_metrics(df):
    """Execute ``df`` and return the number of files and rows read by its Parquet scans. Requires AQE to be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    metrics = [leaves.apply(i).metrics() for i in range(leaves.size())]
    return tuple(
        sum(scan.apply(name).value() for scan in metrics)
        for name in ("numFiles", "numOutputRows")
    )


def shuffle_metrics(df):
    """Execute ``df`` and return the row, byte and partition counts of each shuffle. Requires AQE to be disabled."""
    df.collect()
    shuffles = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            write_metrics = (
                node.metrics().apply(name).value()
                for name in ("shuffleRecordsWritten", "dataSize")
            )
            shuffles.append(Shuffle(*write_metrics, node.numPartitions()))
    return shuffles
