"""Intermediate results, materialized in the cluster's shared checkpoint directory so they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.folder import TemporaryFolder

# Compression codec for all Parquet writes. It produces smaller files than Spark's default.
COMPRESSION = "zstd"


class Scratch(TemporaryFolder):
    """A folder of its own under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, _get_scratch_root(spark))
        self._names: dict[DataFrame, str] = {}

    def materialize(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back, so that it is computed only once.

        Unlike caching, this truncates the lineage and survives executor loss. Unlike ``checkpoint``, it gives the
        optimizer accurate size statistics and allows column pruning in downstream reads.
        """
        name = uuid4().hex
        df.write.parquet(f"{self.path}/{name}", compression=COMPRESSION)
        materialized_df = df.sparkSession.read.schema(df.schema).parquet(
            f"{self.path}/{name}"
        )
        self._names[materialized_df] = name
        return materialized_df

    def free(self, *materialized_dfs: DataFrame) -> None:
        """Delete the files backing :meth:`materialize` results that will not be read again."""
        for df in materialized_dfs:
            self._file_system.delete(self._child(self._names.pop(df)), True)


_current_scratch: ContextVar[Scratch | None] = ContextVar("scratch", default=None)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it until the enclosing :func:`scratch_scope`, or else the application, exits."""
    return (_current_scratch.get() or Scratch(df.sparkSession)).materialize(df)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything :func:`materialize` wrote in this block on exit. Write any permanent output before then."""
    with Scratch(spark) as scratch:
        token = _current_scratch.set(scratch)
        try:
            yield
        finally:
            _current_scratch.reset(token)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # In local mode the driver and executor run in one process, so any local directory is shared.
    return tempfile.gettempdir()
