"""Data quality checks that run on demand rather than with every release."""

from pyspark.sql import DataFrame

from tillhouse.quality.checks import RowCheck, count_failures
from tillhouse.sources.schemas import PII_COLUMNS
from tillhouse.storage import Warehouse

# Matches text that looks like an email address or a WKT point such as POINT(13.4 52.5).
PII_PATTERN = r"(?i)[^\s@]@[^\s@]+\.[a-z]{2}|POINT ?\(-?\d"

# Timestamp column required for each order or item status. Returns are checked in the main suite.
STATUS_TO_MILESTONE = {"Shipped": "shipped_at", "Complete": "delivered_at"}


def no_personal_data(model: str, df: DataFrame) -> RowCheck:
    """Build a check that fails rows with a non-null PII column or a string value matching the PII pattern.

    Table writes already reject PII columns by name; this also catches values such as an email address entered as a city.
    Violations omit string and PII columns, so that investigating them does not expose the data further.
    """
    pii_column_conditions = [
        f"{column} IS NOT NULL"
        for column in df.columns
        if column.lower() in PII_COLUMNS
    ]
    pii_pattern_conditions = [
        f"{column} RLIKE r'{PII_PATTERN}'"
        for column, dtype in df.dtypes
        if dtype == "string"
    ]
    display_columns = tuple(
        column
        for column, dtype in df.dtypes
        if dtype != "string" and column.lower() not in PII_COLUMNS
    )
    return RowCheck(
        name="no_personal_data",
        model=model,
        fails=" OR ".join(pii_column_conditions + pii_pattern_conditions) or "false",
        show=display_columns,
    )


def build_personal_data_report(warehouse: Warehouse) -> DataFrame:
    """Return each stored table's row count and the number of rows that fail :func:`no_personal_data`."""
    tables = {table.spec.name: table.read() for table in warehouse.tables()}
    checks = [no_personal_data(name, df) for name, df in tables.items()]
    return count_failures(tables.__getitem__, checks).select(
        "model", "checked_rows", "failing_rows"
    )


def build_timeline_checks(
    model: str, status_column: str, created_at_column: str
) -> list[RowCheck]:
    """Build checks that timestamps are chronological and consistent with the status. Violations skew fulfilment times."""
    timestamp_columns = (created_at_column, "shipped_at", "delivered_at", "returned_at")
    sequence_checks = [
        RowCheck(
            name="in_sequence",
            model=model,
            column=later,
            applies=f"{earlier} IS NOT NULL AND {later} IS NOT NULL",
            fails=f"{later} < {earlier}",
        )
        for earlier, later in zip(timestamp_columns, timestamp_columns[1:])
    ]
    status_checks = [
        RowCheck(
            name="fits_status",
            model=model,
            column=column,
            applies=f"{status_column} = '{status}'",
            fails=f"{column} IS NULL",
        )
        for status, column in STATUS_TO_MILESTONE.items()
    ]
    return sequence_checks + status_checks


TIMELINE_CHECKS = [
    *build_timeline_checks("stg_orders", "order_status", "order_created_at"),
    *build_timeline_checks("stg_order_items", "item_status", "item_created_at"),
]
