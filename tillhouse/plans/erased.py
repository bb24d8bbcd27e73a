"""Suppression list of erased customers. Their rows remain in the sources, so every load must filter them out."""

from pyspark.sql import DataFrame

from tillhouse.operators.lookup import join_dimensions
from tillhouse.storage import TableSpec, Warehouse
from tillhouse.storage.warehouse import GOVERNANCE_SCHEMA

ERASED_USERS = TableSpec(GOVERNANCE_SCHEMA, "erased_users")


def exclude_erased_users(
    warehouse: Warehouse, df: DataFrame, user_column: str | None = "user_id"
) -> DataFrame:
    """Filter out the rows of erased customers. Rows are kept if ``user_column`` is null or not in the schema.

    To mitigate skew, hot customer keys are salted by the first column of ``df``, which is usually the row id.
    """
    table = warehouse.table(ERASED_USERS)
    if user_column not in df.columns or table.current() is None:
        return df
    erased_users = table.read().selectExpr(
        f"erased_id AS {user_column}", "true AS _erased"
    )
    return (
        join_dimensions(df, {user_column: erased_users}, df.columns[0], how="left")
        .where("_erased IS NULL")
        .drop("_erased")
    )
