"""Warehouse storage, with one folder per schema so that access and retention can be configured per layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.folder import Folder
from tillhouse.storage.scratch import Scratch
from tillhouse.storage.table import Table, TableNotStoredError, TableSpec

STAGING_SCHEMA = "analytics_staging"
MARTS_SCHEMA = "analytics_marts"
SNAPSHOTS_SCHEMA = "analytics_snapshots"
STREAMING_SCHEMA = "analytics_streaming"
QUALITY_SCHEMA = "analytics_quality"
PREDICTIONS_SCHEMA = "analytics_predictions"
GOVERNANCE_SCHEMA = "analytics_governance"


class Warehouse:
    """A collection of tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, str(root)).address()

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared checkpoint folder for the lifetime of the application."""
        return cls(spark, Scratch(spark).path)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, whether or not it exists yet."""
        return Table(self.spark, self.root, spec)

    def store(self, spec: TableSpec, df: DataFrame, run_at: datetime) -> DataFrame:
        """Overwrite a table with ``df`` and return the data read back from storage."""
        table = self.table(spec)
        return table.read(table.publish(table.draft(df), run_at))

    def tables(self) -> list[Table]:
        """List all published tables, for reading. Raises if there are none, since the root path may be wrong."""
        candidates = (
            self.table(TableSpec(schema, name))
            for schema in Folder(self.spark, self.root).names()
            for name in Folder(self.spark, f"{self.root}/{schema}").names()
        )
        published_tables = [table for table in candidates if table.current()]
        if not published_tables:
            raise TableNotStoredError(f"no table is stored in {self.root}")
        return published_tables

    def register(self) -> list[str]:
        """Register each published table as a ``schema.table`` view in the session catalog and return the view names.

        With a shared metastore, this exposes the warehouse to SQL clients and dashboards. Each view is pinned to the
        version that was current when it was created, so call this at the end of every run.
        """
        view_names = []
        for table in self.tables():
            view_names.append(f"{table.spec.schema}.{table.spec.name}")
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {table.spec.schema}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {view_names[-1]} AS {table.as_sql()}"
            )
        return view_names

    def sql(self, statement: str) -> DataFrame:
        """Run a Spark SQL statement with every published table available as a temporary view of the same name."""
        for table in self.tables():
            table.read().createOrReplaceTempView(table.spec.name)
        return self.spark.sql(statement)
