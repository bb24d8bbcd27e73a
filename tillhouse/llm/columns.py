"""Shared column expressions, Arrow UDF wrappers and helpers for passing input columns through an operator."""

import string
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str) -> Column:
    """Make text safe to pass to Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(column: str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(column, lit(WORD_PATTERN)), lit(0)).cast("long")


def pack_columns(df: DataFrame, **inputs: Column) -> DataFrame:
    """Pack all columns into a struct named ``row`` and select the operator's ``inputs`` alongside it."""
    return df.select(
        struct("*").alias("row"), *(value.alias(name) for name, value in inputs.items())
    )


def unpack_columns(df: DataFrame, *outputs: str) -> DataFrame:
    """Restore the columns packed by :func:`pack_columns` and append ``outputs``, replacing any with the same name."""
    passthrough_columns = [
        name for name in df.schema["row"].dataType.names if name.lower() not in outputs
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_columns), *outputs
    )


def elementwise_udf(
    func_factory: Callable[[], Callable], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies the function returned by ``func_factory`` to each value.

    ``func_factory`` runs once per task, so use it for expensive setup such as building an automaton or a vocabulary.
    """
    arrow_result_type = arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for batch in batches:
            yield pa.array([func(value.as_py()) for value in batch], arrow_result_type)

    return arrow_batch_udf(apply, result_type)


def arrow_batch_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]], result_type: str
) -> Callable:
    """Create a UDF over Arrow batches that Spark evaluates only once per row."""

    def apply_and_release(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(batches)
        # The Python worker outlives the task, so memory left in Arrow's pool would be unavailable to later stages.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic; otherwise Spark inlines it into filters on its result and evaluates it twice.
    return arrow_udf(apply_and_release, result_type).asNondeterministic()


def arrow_type(spark_type: str) -> pa.DataType:
    """Convert a Spark DDL type string to the corresponding Arrow type."""
    return to_arrow_type(DataType.fromDDL(spark_type))
