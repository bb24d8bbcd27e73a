"""Tests for physical plan properties that query results on small tables would not reveal."""

import re

import pytest

from tests.compare import assert_matches_sql, physical_plan
from tests.conftest import configured
from tests.shop import at
from tillhouse.functions.times import timestamp_literal
from tillhouse.history import expected_sql as history_sql
from tillhouse.history import queries as history
from tillhouse.metrics import expected_sql as metrics_sql
from tillhouse.metrics import queries as metrics
from tillhouse.metrics import query_metrics
from tillhouse.models.staging import ITEMS
from tillhouse.plans.tables import (
    CUSTOMERS,
    ENRICHED,
    get_closing_run_tables,
    get_derived_tables,
)
from tillhouse.settings import CLOSING_RUN, DECEMBER_RUN
from tillhouse.sources import Sources
from tillhouse.sources.schemas import PII_COLUMNS


@pytest.fixture
def full_plans(spark):
    with configured(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        yield


def test_customer_mart_reads_no_pii_and_avoids_python_udfs_and_unscalable_operators(
    spark, data_dir, full_plans
):
    plan = physical_plan(
        get_closing_run_tables(spark, str(data_dir / "sf0.001"))(CUSTOMERS)
    )
    assert "traffic_source" in plan and not any(
        column in plan for column in PII_COLUMNS
    )
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_metric_query_on_sources_prunes_unused_columns(spark, odd_dir, full_plans):
    plan = physical_plan(
        query_metrics(
            get_closing_run_tables(spark, odd_dir), ["revenue"], grain="month"
        )
    )
    assert plan.count("ReadSchema: struct<id:bigint>") == 2 and "shipped_at" not in plan


def test_load_time_and_high_water_mark_filters_are_pushed_down(
    spark, odd_dir, full_plans
):
    raw_df = Sources(spark, odd_dir).read(ITEMS.source, DECEMBER_RUN.loaded_through)
    plan = physical_plan(
        ITEMS.stage(
            raw_df.where(raw_df.created_at > timestamp_literal(at("2025-11-01"))),
            DECEMBER_RUN.at,
        )
    )
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(loaded_at.*GreaterThan\(created_at", plan
    )


def test_metric_query_prunes_columns_and_pushes_down_filters(
    spark, odd_dir, full_plans
):
    tables = get_derived_tables(
        Sources(spark, odd_dir), CLOSING_RUN, computed_once=[ENRICHED]
    )
    plan = physical_plan(
        query_metrics(tables, ["revenue"], by=["brand"], where={"country": "Germany"})
    )
    assert "EqualTo(country,Germany)" in plan
    assert (
        "ReadSchema: struct<sale_price:decimal(18,2),brand:string,country:string,is_revenue_item:boolean>"
        in plan
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (
            metrics.metric_revenue_by_customer_status,
            metrics_sql.METRIC_REVENUE_BY_CUSTOMER_STATUS,
        ),
        (history.snap_location_at_order, history_sql.SNAP_LOCATION_AT_ORDER),
    ],
    ids=["dimension", "history"],
)
def test_results_match_sql_with_broadcast_joins_disabled(
    spark, as_if_huge, data_dir, query, sql
):
    source_dir = str(data_dir / "sf0.01")
    result_df = query(spark, source_dir)
    assert "salt" in physical_plan(result_df) and "Broadcast" not in physical_plan(
        result_df
    )
    assert_matches_sql(result_df, sql, source_dir)
