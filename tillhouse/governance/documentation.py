"""Generate the data dictionary and store it as a warehouse table."""

from pyspark.sql import DataFrame

from tillhouse.governance.descriptions import TABLE_DESCRIPTIONS, describe_column
from tillhouse.history.snapshots import SNAPSHOTS
from tillhouse.operators.frames import labels, count_rows_per_frame
from tillhouse.plans.tables import MODELS
from tillhouse.quality.suite import get_warehouse_checks
from tillhouse.settings import Run
from tillhouse.storage import TableNotStoredError, TableSpec, Warehouse
from tillhouse.storage.warehouse import GOVERNANCE_SCHEMA

DOCUMENTATION = TableSpec(GOVERNANCE_SCHEMA, "documentation")

_METADATA_FIELDS = "model string, column_name string, data_type string, is_key boolean, target_schema string"
_DESCRIPTION_FIELDS = "built_from string, checks string, table_description string, column_description string"


def document_warehouse(warehouse: Warehouse, run: Run) -> DataFrame:
    """Write and return the data dictionary, with one row per column of every stored model and snapshot.

    Data types and row counts come from the stored tables. Keys, direct upstream dependencies and checks come from the
    same definitions the jobs use, so they cannot go stale. Lists are sorted and comma-separated.
    """
    tables = {
        table.spec.name: table
        for table in warehouse.tables()
        if table.spec.name in TABLE_DESCRIPTIONS
    }
    if not tables:
        raise TableNotStoredError(
            f"no warehouse table or history is stored in {warehouse.root}"
        )
    table_dfs = {name: table.read() for name, table in tables.items()}
    checks = get_warehouse_checks(run)
    keys = {name: [model.key] for name, model in MODELS.items()}
    keys |= {name: [snapshot.key, "valid_from"] for name, snapshot in SNAPSHOTS.items()}
    records = (
        {
            "model": name,
            "column_name": column,
            "data_type": data_type,
            "is_key": column in keys[name],
            "target_schema": tables[name].spec.schema,
            "built_from": (
                ",".join(sorted(MODELS[name].inputs))
                if name in MODELS
                else SNAPSHOTS[name].source
            ),
            "checks": ",".join(
                sorted(
                    check.name
                    for check in checks
                    if (check.model, check.column) == (name, column)
                )
            ),
            "table_description": TABLE_DESCRIPTIONS[name],
            "column_description": describe_column(name, column),
        }
        for name, df in table_dfs.items()
        for column, data_type in df.dtypes
    )
    metadata_df = labels(
        warehouse.spark,
        records,
        f"{_METADATA_FIELDS}, row_count bigint, {_DESCRIPTION_FIELDS}",
    )
    with_counts_df = metadata_df.drop("row_count").join(
        count_rows_per_frame(table_dfs, "model"), "model"
    )
    return warehouse.store(
        DOCUMENTATION, with_counts_df.select(*metadata_df.columns), run.at
    )
