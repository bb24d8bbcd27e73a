"""Warehouse build tests: input validation, incremental updates and recovery from interrupted runs."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import to_multiset, rows
from tests.conftest import side_by_side
from tests.faults import FailingWarehouse, Stopped, copy_warehouse, to_local_path
from tests.scans import recorded_scans
from tests.shop import append_rows, at, item, product, user, write_source_tables
from tillhouse.models.enriched import enrich
from tillhouse.models.staging import WRITTEN_AT_COLUMN
from tillhouse.operators.merge import CHANGED_AT
from tillhouse.plans.audit import get_current_versions, drift
from tillhouse.plans.build import build, update
from tillhouse.plans.loads import follow_loads
from tillhouse.plans.tables import (
    CUSTOMERS,
    ENRICHED,
    MODELS,
    get_derived_tables,
    get_stored_tables,
)
from tillhouse.session import run_concurrently
from tillhouse.settings import CLOSING_RUN, DECEMBER_RUN, NOVEMBER_RUN
from tillhouse.sources import Sources, SourceSchemaError
from tillhouse.storage import TableNotStoredError, Warehouse


def collect_tables(warehouse, without=()):
    read_table = get_stored_tables(warehouse)
    return dict(
        zip(
            MODELS,
            run_concurrently(
                warehouse.spark,
                lambda name: rows(read_table(name).drop(*without)),
                MODELS,
            ),
        )
    )


def test_missing_source_column_fails_before_any_write(spark, warehouse, tmp_path):
    data_dir = write_source_tables(tmp_path / "shop")
    (products_file,) = Path(data_dir, "raw_products.parquet").iterdir()
    pq.write_table(pa.table({"id": [1]}), products_file)
    with pytest.raises(SourceSchemaError, match="retail_price"):
        build(Sources(spark, data_dir), warehouse, CLOSING_RUN)
    assert not to_local_path(warehouse.root).exists()


def test_rejects_missing_upstream_tables_and_unknown_layers(
    spark, warehouse, empty_dir
):
    with pytest.raises(TableNotStoredError, match=f"{ENRICHED}, stg_users"):
        build(Sources(spark, empty_dir), warehouse, CLOSING_RUN, select=["marts"])
    with pytest.raises(ValueError, match="unknown layers or tables: gold"):
        build(Sources(spark, empty_dir), warehouse, CLOSING_RUN, select=["gold"])


@pytest.mark.parametrize(
    ("lookback_days", "status", "ids"),
    [(0, "Shipped", {1, 2, 5}), (30, "Returned", {1, 2, 3, 5})],
)
def test_late_arriving_rows_and_updates_require_lookback_window(
    spark, warehouse, tmp_path, lookback_days, status, ids
):
    first_batch = [
        item(1, created_at="2025-11-20", status="Shipped"),
        item(2, created_at="2025-11-30"),
    ]
    second_batch = [
        item(1, created_at="2025-11-20", status="Returned"),
        item(3, created_at="2025-11-30"),
    ]
    second_batch += [
        item(4, created_at="2025-10-31"),
        item(5, created_at="2025-12-05"),
        item(6, created_at=None),
    ]
    items = first_batch + [row | {"loaded_at": "2025-12-15"} for row in second_batch]
    sources = Sources(
        spark, write_source_tables(tmp_path / "shop", raw_order_items=items)
    )
    for run in (DECEMBER_RUN, replace(CLOSING_RUN, lookback_days=lookback_days)):
        build(sources, warehouse, run, select=["stg_order_items"])
    statuses = dict(
        rows(
            get_stored_tables(warehouse)("stg_order_items"),
            "order_item_id",
            "item_status",
        ).keys()
    )
    assert set(statuses) == ids and statuses[1] == status
    assert list(get_current_versions(warehouse)) == ["stg_order_items"]


@pytest.mark.parametrize(
    ("lookback_days", "months", "ids"),
    [
        (0, {"202511", "202512"}, {1, 2, 3, 5, 6}),
        (30, {"202510", "202511", "202512"}, {1, 2, 3, 4, 5, 6}),
    ],
)
def test_incremental_fact_build_scans_only_recent_staging_partitions(
    spark, warehouse, tmp_path, lookback_days, months, ids
):
    first_batch = [
        item(1, created_at="2024-12-31"),
        item(2, created_at="2025-11-20"),
        item(3, created_at=None),
    ]
    second_batch = [
        item(4, created_at="2025-10-31"),
        item(5, created_at="2025-11-30"),
        item(7, created_at=None),
    ]
    second_batch += [item(6, created_at="2025-12-01")] * 2
    items = first_batch + [row | {"loaded_at": "2025-12-15"} for row in second_batch]
    data_dir = write_source_tables(
        tmp_path / "shop",
        raw_order_items=items,
        raw_users=[user(1)],
        raw_products=[product(1)],
    )
    sources = Sources(spark, data_dir)
    staging_tables = MODELS[ENRICHED].inputs
    build(sources, warehouse, DECEMBER_RUN, select=[*staging_tables, ENRICHED])
    build(
        sources, warehouse, CLOSING_RUN, select=["stg_order_items"], full_refresh=True
    )
    with recorded_scans() as scans:
        build(
            sources,
            warehouse,
            replace(CLOSING_RUN, lookback_days=lookback_days),
            select=[ENRICHED],
        )
    assert rows(get_stored_tables(warehouse)(ENRICHED), "order_item_id") == to_multiset(
        *zip(ids)
    )
    assert set(re.findall(r"month=(\d+)", str(scans("stg_order_items")))) == months


def test_customer_marts_share_one_scan_and_channels_exclude_stale_customers(
    spark, warehouse, tmp_path
):
    items = [
        item(1),
        item(1),
        item(2, order_id=None, user_id=2),
        item(3, user_id=3, sale_price=None),
    ]
    users = [
        user(1),
        user(1),
        user(2),
        user(3, traffic_source=None),
        user(4, traffic_source=""),
    ]
    shared_tables = {
        "raw_order_items": [*items, item(4, user_id=None)],
        "raw_products": [product(1)],
    }
    customer_marts = ["mart_customer_acquisition", CUSTOMERS]
    for name, registered_users in (("earlier", [*users, user(5)]), ("later", users)):
        sources = Sources(
            spark,
            write_source_tables(
                tmp_path / name, raw_users=registered_users, **shared_tables
            ),
        )
        build(
            sources,
            warehouse,
            CLOSING_RUN,
            select=["staging", ENRICHED],
            full_refresh=True,
        )
        with recorded_scans() as scans:
            build(sources, warehouse, CLOSING_RUN, select=customer_marts)
    channels_df, customers_df = map(get_stored_tables(warehouse), customer_marts)
    metric_columns = (
        "registered_customers",
        "purchasing_customers",
        "total_orders",
        "total_revenue",
        "total_margin",
    )
    assert rows(channels_df, "acquisition_channel", *metric_columns) == to_multiset(
        ("Search", 2, 1, 1, 20, 12), (None, 1, 1, 1, 0, 0), ("", 1, 0, 0, 0, 0)
    )
    assert rows(customers_df, "user_id", "lifetime_value") == to_multiset(
        (1, 10), (2, 10), (3, 0), (4, 0), (5, 0)
    )
    assert len(scans(ENRICHED)) == len(scans("stg_users")) == 1


def test_drift_report_is_not_recomputed_on_repeated_reads(spark, warehouse, tmp_path):
    late_load = {"loaded_at": "2025-12-15"}
    users = [
        user(1),
        user(2, country=None),
        user(2, country=None),
        user(1, country=None, **late_load),
        user(3, **late_load),
    ]
    sources = Sources(spark, write_source_tables(tmp_path / "shop", raw_users=users))
    old_versions = build(sources, warehouse, DECEMBER_RUN, select=["stg_users"])
    new_versions = build(
        sources,
        warehouse,
        CLOSING_RUN,
        select=["stg_users", "stg_orders"],
        full_refresh=True,
    )
    with recorded_scans() as scans:
        report_df = drift(warehouse, old_versions, new_versions)
        assert (
            rows(report_df)
            == rows(report_df)
            == to_multiset(("stg_users", 1, 0, 1, 1), ("stg_orders", 0, 0, 0, 0))
        )
    assert len(scans("stg_users")) == 2


def test_refresh_computes_mom_change_across_gap_and_preserves_older_months(
    spark, warehouse, tmp_path
):
    sales = [
        item(1, created_at="2025-02-10"),
        item(2, created_at="2025-08-10"),
        item(3, created_at="2025-11-10"),
    ]
    data_dir = write_source_tables(
        tmp_path / "shop",
        raw_order_items=sales,
        raw_users=[user(1)],
        raw_products=[product(1)],
    )
    late_sales = [
        item(4, created_at="2025-02-11"),
        item(5, created_at="2025-08-11", sale_price="25"),
    ]
    append_rows(
        data_dir,
        "raw_order_items",
        [row | {"loaded_at": "2025-12-15"} for row in late_sales],
    )
    for run in (DECEMBER_RUN, CLOSING_RUN):
        update(
            warehouse,
            MODELS["mart_order_performance"],
            get_derived_tables(Sources(spark, data_dir), run),
            run,
        )
    mart_df = get_stored_tables(warehouse)("mart_order_performance")
    assert rows(
        mart_df, "order_month", "gross_revenue", "revenue_mom_change"
    ) == to_multiset(
        (date(2025, 2, 1), 10, None),
        (date(2025, 8, 1), 35, 15),
        (date(2025, 11, 1), 10, -25),
    )


def test_follow_loads_repairs_merged_warehouse_and_matches_full_build(
    spark, odd_dir, tmp_path
):
    sources, incremental_warehouse, rebuilt_warehouse = Sources(spark, odd_dir), *(
        Warehouse(spark, tmp_path / name) for name in "ab"
    )
    for run in (NOVEMBER_RUN, DECEMBER_RUN):
        build(sources, incremental_warehouse, run, select=["staging"])
    for run in (DECEMBER_RUN, CLOSING_RUN):
        follow_loads(sources, incremental_warehouse, run)
    build(sources, rebuilt_warehouse, CLOSING_RUN)
    audit_columns = ("loaded_at", WRITTEN_AT_COLUMN, CHANGED_AT)
    assert collect_tables(
        incremental_warehouse, without=audit_columns
    ) == collect_tables(rebuilt_warehouse, without=audit_columns)


@pytest.mark.parametrize(
    ("stopped", "joined_again"),
    [(False, {2, 3, 4, 5, 6, 7}), (True, {1, 2, 3, 4, 5, 6, 7})],
)
def test_follow_loads_rejoins_only_affected_items_unless_interrupted(
    spark, tmp_path, monkeypatch, stopped, joined_again
):
    november_load, december_load, final_load = (
        {"loaded_at": day} for day in ("2025-11-15", "2025-12-15", "2025-12-20")
    )
    items = [
        item(1),
        item(2, user_id=2),
        item(3, product_id=2),
        item(4, user_id=3),
        item(5),
        item(6, **november_load),
    ]
    users = [
        user(1),
        user(2),
        user(8, **november_load),
        user(2, country="Peru", **december_load),
        user(3, **december_load),
    ]
    products = [
        product(1),
        product(2),
        product(8, **november_load),
        product(2, cost="7", **december_load),
    ]
    data_dir = write_source_tables(
        tmp_path / "shop",
        raw_order_items=[
            *items,
            item(5, user_id=None, **december_load),
            item(7, **final_load),
        ],
        raw_users=[*users, user(9, **final_load)],
        raw_products=[*products, product(9, **final_load)],
    )
    sources = Sources(spark, data_dir)
    incremental_warehouse = Warehouse(spark, tmp_path / "followed")
    joined_ids = set()
    follow_loads(sources, incremental_warehouse, DECEMBER_RUN)
    if stopped:
        failing_warehouse = FailingWarehouse(
            spark, incremental_warehouse.root, before=lambda name, _: name == ENRICHED
        )
        with pytest.raises(Stopped):
            follow_loads(sources, failing_warehouse, CLOSING_RUN)

    def enrich_spy(items_df, *args):
        joined_ids.update(row.order_item_id for row in items_df.collect())
        return enrich(items_df, *args)

    expected_df = get_derived_tables(sources, CLOSING_RUN)(ENRICHED)
    monkeypatch.setattr("tillhouse.plans.tables.enrich", enrich_spy)
    follow_loads(sources, incremental_warehouse, CLOSING_RUN)
    assert joined_ids == joined_again
    assert rows(get_stored_tables(incremental_warehouse)(ENRICHED)) == rows(expected_df)


@pytest.fixture(scope="module")
def restart(request, spark, odd_dir, tmp_path_factory):
    """Restart the closing run on copies of the December warehouse, after it completes or fails before publishing a table."""
    sources = Sources(spark, odd_dir)
    base_dir = tmp_path_factory.mktemp("restarts")
    december_warehouse = Warehouse(spark, base_dir / "december")
    build(sources, december_warehouse, DECEMBER_RUN)
    baseline_warehouse = Warehouse(
        spark, copy_warehouse(december_warehouse, base_dir / "undisturbed")
    )
    build(sources, baseline_warehouse, CLOSING_RUN)
    expected = collect_tables(baseline_warehouse)

    def stop_and_restart(stop_at, resume):
        root = copy_warehouse(december_warehouse, base_dir / f"{stop_at}-{resume}")
        if stop_at is None:
            copy_warehouse(baseline_warehouse, root)
        else:
            with pytest.raises(Stopped):
                build(
                    sources,
                    FailingWarehouse(
                        spark, root, before=lambda name, _: name == stop_at
                    ),
                    CLOSING_RUN,
                )
            assert get_current_versions(Warehouse(spark, root))[stop_at].run_at == at(
                "2025-12-01"
            )
        build(sources, Warehouse(spark, root), CLOSING_RUN, resume=resume)
        assert collect_tables(Warehouse(spark, root)) == expected

    with side_by_side(request, stop_and_restart) as result:
        yield result


@pytest.mark.parametrize(
    ("stop_at", "resume"),
    [("stg_order_items", True), (ENRICHED, True), (CUSTOMERS, True), (None, False)],
)
def test_restarting_interrupted_or_completed_run_is_idempotent(
    restart, stop_at, resume
):
    restart(stop_at=stop_at, resume=resume)
