"""Audit reports on the warehouse's contents and the changes made by each run."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, lag, lit

from tillhouse.models.staging import WRITTEN_AT_COLUMN
from tillhouse.operators.frames import labels, union_by_name
from tillhouse.operators.merge import CHANGED_AT, count_differences
from tillhouse.plans.tables import MODELS
from tillhouse.session import run_concurrently
from tillhouse.storage import Table, Version, Warehouse


def get_current_versions(warehouse: Warehouse) -> dict[str, Version]:
    """Return the current published version of each stored table."""
    versions = {
        name: warehouse.table(model.spec).current() for name, model in MODELS.items()
    }
    return {name: version for name, version in versions.items() if version}


def build_table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the target schema, row count, control total and last write time of each stored table."""
    return compute_control_totals(
        warehouse, get_current_versions(warehouse).items()
    ).drop("version")


def get_run_history(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, row count delta and control total after every run that wrote it."""
    versions = [
        (name, version)
        for name, model in MODELS.items()
        for version in warehouse.table(model.spec).versions()
    ]
    previous_row_count = lag("row_count", default=0).over(
        Window.partitionBy("model").orderBy("version")
    )
    return compute_control_totals(warehouse, versions).select(
        col("built_at").alias("run_at"),
        "model",
        "row_count",
        (col("row_count") - previous_row_count).alias("added_rows"),
        "control_total",
    )


def compute_control_totals(
    warehouse: Warehouse, versions: Iterable[tuple[str, Version]]
) -> DataFrame:
    """Compute the row count and control total of each given table version from its data files, in a single job."""
    metadata_rows, control_dfs = [], []
    for index, (name, version) in enumerate(versions):
        model = MODELS[name]
        metadata = {
            "model": name,
            "target_schema": model.spec.schema,
            "version": version.number,
        }
        metadata_rows.append({"line": index, **metadata, "built_at": version.run_at})
        df = warehouse.table(model.spec).read(version)
        control_dfs.append(
            df.selectExpr(
                f"{index} AS line", f"CAST({model.control} AS DECIMAL(28,2)) AS control"
            )
        )
    totals = (
        union_by_name(
            control_dfs
            or [labels(warehouse.spark, [], "line int, control decimal(28,2)")]
        )
        .groupBy("line")
        .agg(count("*").alias("row_count"), F.sum("control").alias("control_total"))
    )
    schema = "line int, model string, target_schema string, version int, built_at timestamp_ntz"
    return (
        labels(warehouse.spark, metadata_rows, schema)
        .join(totals, "line", "left")
        .fillna(0)
        .drop("line")
    )


def drift(
    warehouse: Warehouse,
    old_versions: Mapping[str, Version],
    new_versions: Mapping[str, Version],
) -> DataFrame:
    """Count the added, removed, changed and unchanged keys between two versions of each table.

    Comparing the versions before and after a full refresh shows how far the incremental tables had drifted because of
    late-arriving rows and missed updates. Audit timestamp columns are excluded from the comparison.

    Each table is compared eagerly in its own job, so reading the report does not rescan any table.
    """

    def diff_table(name: str) -> dict[str, object]:
        table = warehouse.table(MODELS[name].spec)
        after = table.read(new_versions[name])
        before = (
            table.read(old_versions[name])
            if name in old_versions
            else after.where("false")
        )
        counts = count_differences(
            before, after, [MODELS[name].key], ignoring=[WRITTEN_AT_COLUMN, CHANGED_AT]
        )
        return {"model": name, **counts.first().asDict()}

    schema = "model string, added_rows bigint, removed_rows bigint, changed_rows bigint, unchanged_rows bigint"
    return labels(
        warehouse.spark,
        run_concurrently(warehouse.spark, diff_table, new_versions),
        schema,
    )


def profile_columns(warehouse: Warehouse) -> DataFrame:
    """Profile each column of every stored table: data type, null and empty counts, and min and max values.

    The result is a data dictionary of the current data. Each table is scanned once, and only one row per task is shuffled.
    """

    def build_stats_sql(column: str, data_type: str) -> str:
        is_empty = f"`{column}` = ''" if data_type == "string" else "false"
        return f"""struct(
            '{column}' AS column_name, '{data_type}' AS data_type, count(*) AS row_count,
            count(*) - count(`{column}`) AS null_rows, count_if({is_empty}) AS empty_rows,
            string(min(`{column}`)) AS min_value, string(max(`{column}`)) AS max_value)"""

    def profile_table(table: Table) -> DataFrame:
        df = table.read()
        column_stats = df.selectExpr(
            f"array({', '.join(build_stats_sql(*column) for column in df.dtypes)}) AS columns"
        )
        return column_stats.select(
            lit(table.spec.name).alias("model"), inline("columns")
        )

    return union_by_name(map(profile_table, warehouse.tables()))
