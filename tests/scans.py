"""Track which files a job scans, and how often, by inspecting the query plans of its actions."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


@contextmanager
def recorded_scans():
    """Record scans in the block and yield a function that maps a table name to one list of input files per scan."""
    scans = []

    def wrap_action(action, get_df):
        def wrapper(self, *args, **kwargs):
            scans.extend(_scanned_files(get_df(self)))
            return action(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "parquet",
            wrap_action(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        for name in ("collect", "count", "isEmpty"):
            patch.setattr(
                DataFrame, name, wrap_action(getattr(DataFrame, name), lambda df: df)
            )
        yield lambda table: [
            files
            for files in scans
            if any(f"/{table}/" in _without_suffix(file) for file in files)
        ]


def _without_suffix(path):
    return path.replace(".parquet", "")


def _scanned_files(df):
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = (
        leaf
        for subplan in (plan, *_items(plan.subqueriesAll()))
        for leaf in _items(subplan.collectLeaves())
    )
    return [
        list(leaf.relation().inputFiles())
        for leaf in leaves
        if leaf.nodeName() == "LogicalRelation"
    ]


def _items(scala_seq):
    return [scala_seq.apply(i) for i in range(scala_seq.size())]
