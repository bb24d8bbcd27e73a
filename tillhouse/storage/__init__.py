"""Table storage: Parquet directories on any file system that Spark supports."""

from tillhouse.storage.table import (
    PersonalDataError,
    Table,
    TableNotStoredError,
    TableSpec,
    Version,
)
from tillhouse.storage.warehouse import Warehouse

__all__ = [
    "PersonalDataError",
    "Table",
    "TableNotStoredError",
    "TableSpec",
    "Version",
    "Warehouse",
]
