"""Batch and streaming readers for the source tables."""

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillhouse.functions.times import timestamp_literal
from tillhouse.sources.schemas import RAW_SCHEMAS, SCHEMAS


class SourceSchemaError(Exception):
    """Raised when a source table is missing a declared column."""


class Sources:
    """Reader for a directory in which each source table is a Parquet file or directory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._verified: set[str] = set()

    def read(self, table: str, loaded_through: datetime | None = None) -> DataFrame:
        """Read a table's declared columns, optionally filtered to rows loaded or extracted up to ``loaded_through``."""
        df = self.spark.read.schema(self._verified_schema(table)).parquet(
            self._path(table)
        )
        timestamp_col = col("loaded_at" if table in RAW_SCHEMAS else "extracted_at")
        return (
            df
            if loaded_through is None
            else df.where(timestamp_col <= timestamp_literal(loaded_through))
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's declared columns as a file stream."""
        reader = self.spark.readStream.schema(self._verified_schema(table))
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source treats a plain path as a directory. A glob pattern also supports single-file tables.
        return reader.parquet(re.sub(r"parquet$", "{parquet}", self._path(table)))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _verified_schema(self, table: str) -> StructType:
        """Return the declared schema after verifying its columns exist, as Spark would read missing ones as null."""
        declared_schema = SCHEMAS[table]
        if table not in self._verified:
            actual_columns = {
                name.lower()
                for name in self.spark.read.parquet(self._path(table)).columns
            }
            missing_columns = [
                name for name in declared_schema.names if name not in actual_columns
            ]
            if missing_columns:
                raise SourceSchemaError(
                    f"{self._path(table)} lacks the declared columns: {', '.join(missing_columns)}"
                )
            self._verified.add(table)
        return declared_schema
