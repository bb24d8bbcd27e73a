"""Source freshness checks that detect when raw tables stop receiving new rows."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillhouse.functions.money import round_to_cents
from tillhouse.functions.times import (
    SECONDS_PER_HOUR,
    timestamp_literal,
    seconds_between,
)
from tillhouse.operators.frames import labels, count_rows_per_frame, union_by_name
from tillhouse.sources import Sources
from tillhouse.sources.schemas import RAW_SCHEMAS

FRESHNESS_WARN_AFTER_HOURS = 24
FRESHNESS_ERROR_AFTER_HOURS = 72


def check_source_freshness(
    sources: Sources,
    checked_at: datetime,
    warn_after_hours: float = FRESHNESS_WARN_AFTER_HOURS,
    error_after_hours: float = FRESHNESS_ERROR_AFTER_HOURS,
    loaded_through: datetime | None = None,
    count_rows: bool = False,
) -> DataFrame:
    """Return the age of each raw table's latest row and its freshness status: ``pass``, ``warn`` or ``error``.

    A table with no non-null ``created_at`` is an error. The product catalog lacks that column and is ``skipped``.
    If ``count_rows`` is set, each table's ``row_count`` is computed in the same scan.
    """
    if warn_after_hours > error_after_hours:
        raise ValueError("the warning cannot come later than the error")
    timestamped_tables = [
        table for table, schema in RAW_SCHEMAS.items() if "created_at" in schema.names
    ]
    skipped_tables = [table for table in RAW_SCHEMAS if table not in timestamped_tables]
    aggregates = F.max("created_at").alias("max_created_at"), count("*").alias(
        "row_count"
    )
    stats_df = union_by_name(
        sources.read(name, loaded_through).agg(
            lit(name).alias("source_table"), *aggregates
        )
        for name in timestamped_tables
    )
    age_seconds = seconds_between(col("max_created_at"), timestamp_literal(checked_at))
    warn_seconds, error_seconds = (
        Decimal(str(hours)) * SECONDS_PER_HOUR
        for hours in (warn_after_hours, error_after_hours)
    )
    status = (
        when(age_seconds <= warn_seconds, "pass")
        .when(age_seconds <= error_seconds, "warn")
        .otherwise("error")
    )
    freshness_df = stats_df.withColumns(
        {"age_hours": round_to_cents(age_seconds / SECONDS_PER_HOUR), "status": status}
    )
    if count_rows:
        skipped_counts_df = count_rows_per_frame(
            {name: sources.read(name, loaded_through) for name in skipped_tables},
            "source_table",
        )
        return union_by_name(
            [freshness_df, skipped_counts_df.withColumn("status", lit("skipped"))]
        )
    skipped_df = labels(
        sources.spark,
        ({"source_table": table, "status": "skipped"} for table in skipped_tables),
        "source_table string, status string",
    )
    return union_by_name([freshness_df.drop("row_count"), skipped_df])
