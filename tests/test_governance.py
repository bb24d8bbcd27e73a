"""Test the scheduled pipeline, quarantine, erasure and documentation on datasets small enough to verify by hand."""

from dataclasses import replace
from threading import Barrier

import pytest

from tests.compare import to_multiset, create_dataframe, rows
from tests.faults import FailingWarehouse, to_local_path
from tests.scans import recorded_scans
from tests.shop import append_rows, at, item, order, product, user, write_source_tables
from tillhouse.governance.erasure import find_deleted_users, erase_customers
from tillhouse.governance.queries import warehouse_documentation
from tillhouse.governance.schedule import CHECK_LOG, RUN_LOG, run_scheduled_pipeline
from tillhouse.history.snapshots import ORDERS, USERS, catch_up
from tillhouse.plans.build import build
from tillhouse.plans.loads import follow_loads
from tillhouse.plans.tables import CUSTOMERS, ENRICHED, get_stored_tables
from tillhouse.quality.quarantine import (
    QUARANTINE_TABLES,
    build_with_quarantine,
    get_quarantine_reasons,
)
from tillhouse.settings import CLOSING_RUN
from tillhouse.sources import Sources
from tillhouse.streaming.items import STAGED_ITEMS, start_staged_items


def test_pipeline_passes_with_warnings_fails_on_stale_sources_and_is_idempotent(
    spark, warehouse, tmp_path
):
    recent = {"created_at": "2025-12-30"}
    source_dir = write_source_tables(
        tmp_path / "shop",
        raw_order_items=[
            item(1, **recent),
            item(1, **recent),
            item(2, order_id=1, status="Returned", **recent),
        ],
        **{
            "raw_orders": [order(1, **recent)],
            "raw_users": [user(1, **recent)],
            "raw_products": [product(1)],
        },
        user_extracts=[user(1, extracted_at="2025-12-31")],
    )
    first_run = run_scheduled_pipeline(
        Sources(spark, source_dir), warehouse, CLOSING_RUN
    )
    assert first_run.passed
    assert rows(first_run.steps.drop("run_at")) >= to_multiset(
        *[
            ("freshness", "raw_order_items", "warn", 3),
            ("freshness", "raw_products", "skipped", 1),
        ],
        *[("snapshot", "snp_users", "pass", 1), ("snapshot", "snp_orders", "pass", 0)],
        *[
            ("build", ENRICHED, "pass", 2),
            ("check", ENRICHED, "warn", 1),
            ("check", CUSTOMERS, "pass", 0),
        ],
    )
    for _ in range(2):
        stale_run = run_scheduled_pipeline(
            Sources(spark, source_dir),
            warehouse,
            replace(CLOSING_RUN, at=at("2026-01-05")),
        )
    assert not stale_run.passed and rows(
        stale_run.steps.where("status IN ('fail', 'error')"), "step"
    ) == {("freshness",): 3}
    for log, count in ((RUN_LOG, 25), (CHECK_LOG, 76)):
        assert rows(warehouse.table(log).read(), "run_at") == {
            (CLOSING_RUN.at,): count,
            (at("2026-01-05"),): count,
        }


def test_pipeline_scans_each_table_once_for_checks_and_logging(
    spark, warehouse, tmp_path, monkeypatch
):
    items = [
        item(1),
        item(1),
        item(2, order_id=1, status=None, created_at=None),
        item(3, order_id=None, user_id=None),
    ]
    raw_tables = {
        "raw_order_items": items,
        "raw_orders": [order(1)],
        "raw_users": [user(1)],
        "raw_products": [product(1)],
    }
    sources = Sources(spark, write_source_tables(tmp_path / "shop", **raw_tables))
    build(sources, warehouse, CLOSING_RUN)
    monkeypatch.setattr("tillhouse.governance.schedule.build", lambda *args: None)
    with recorded_scans() as scans:
        report = run_scheduled_pipeline(sources, warehouse, CLOSING_RUN)
    assert rows(report.steps, "step", "target", "row_count") >= to_multiset(
        ("freshness", "raw_order_items", 4),
        ("build", "stg_order_items", 3),
        ("check", "stg_order_items", 3),
    )
    tables = [
        *raw_tables,
        "stg_orders",
        "stg_order_items",
        "stg_users",
        "stg_products",
        ENRICHED,
        CUSTOMERS,
    ]
    assert {name: len(scans(name)) for name in tables} == dict.fromkeys(tables, 1)


def test_build_and_snapshots_run_concurrently(spark, empty_dir, tmp_path):
    barrier = Barrier(2, timeout=120)

    def wait_at_barrier(name, version):
        if name in (ORDERS.name, "stg_orders"):
            barrier.wait()

    report = run_scheduled_pipeline(
        Sources(spark, empty_dir),
        FailingWarehouse(spark, tmp_path, before=wait_at_barrier),
        CLOSING_RUN,
    )
    assert rows(report.steps, "step") == {
        ("freshness",): 4,
        ("snapshot",): 3,
        ("build",): 9,
        ("check",): 9,
    }


def test_quarantine_cascades_from_customer_to_orders_and_items(
    spark, warehouse, tmp_path
):
    first_load = [
        item(1, created_at=None),
        item(2, user_id=2),
        item(3, order_id=1),
        item(4, order_id=None),
    ]
    invalid_update = item(
        3, order_id=1, sale_price="-1", status="Fraud", loaded_at="2025-08-01"
    )
    source_dir = write_source_tables(
        tmp_path / "shop",
        raw_order_items=[*first_load, invalid_update],
        raw_orders=[order(1), order(2, user_id=2)],
        raw_users=[user(1), user(2, traffic_source=None)],
        raw_products=[product(1)],
    )
    assert rows(
        build_with_quarantine(Sources(spark, source_dir), warehouse, CLOSING_RUN)
    ) == to_multiset(
        ("stg_users", 1, 1),
        ("stg_products", 1, 0),
        ("stg_orders", 1, 1),
        ("stg_order_items", 1, 3),
    )
    assert rows(get_quarantine_reasons(warehouse)) == to_multiset(
        *[
            ("stg_users", 2, "not_null", "acquisition_channel"),
            ("stg_orders", 2, "relationships", "user_id"),
        ],
        *[
            ("stg_order_items", 2, "relationships", "user_id"),
            ("stg_order_items", 2, "relationships", "order_id"),
        ],
        ("stg_order_items", 3, "accepted_values", "item_status"),
        ("stg_order_items", 3, "accepted_range", "sale_price"),
        ("stg_order_items", 4, "not_null", "order_id"),
    )
    quarantined_df = warehouse.table(QUARANTINE_TABLES["stg_users"]).read()
    assert quarantined_df.columns == [
        *get_stored_tables(warehouse)("stg_users").columns,
        "reasons",
    ]
    assert rows(
        get_stored_tables(warehouse)(CUSTOMERS), "user_id", "lifetime_value"
    ) == to_multiset((1, 10))


def user_ids_in_any_version(warehouse):
    version_dfs = [
        (table.spec.name, table.read(version))
        for table in warehouse.tables()
        for version in table.versions()
    ]
    id_columns = (
        ("id" if name == USERS.name else "user_id", df) for name, df in version_dfs
    )
    return {
        row[0]
        for column, df in id_columns
        if column in df.columns
        for row in df.select(column).collect()
    }


def test_erased_customer_is_removed_from_all_table_versions_and_never_reloaded(
    spark, warehouse, tmp_path
):
    ids_by_extract_date = {
        "2025-01-01": (1, 2, 3),
        "2025-02-01": (1, 2),
        "2025-03-01": (1, 3),
    }
    source_dir = write_source_tables(
        tmp_path / "shop",
        raw_order_items=[
            item(1),
            item(2, user_id=2, created_at="2025-05-01"),
            item(3, user_id=None),
        ],
        raw_orders=[order(1), order(2, user_id=2)],
        raw_users=[user(1), user(2, traffic_source="Radio"), user(4)],
        raw_products=[product(1)],
        user_extracts=[
            user(user_id, extracted_at=day)
            for day, ids in ids_by_extract_date.items()
            for user_id in ids
        ],
        order_extracts=[order(2, user_id=2, extracted_at="2025-12-01")],
    )
    sources = Sources(spark, source_dir)

    def load_all(build_job):
        build_job(sources, warehouse, CLOSING_RUN)
        for snapshot in (USERS, ORDERS):
            catch_up(sources, warehouse, snapshot)
        start_staged_items(sources, warehouse).awaitTermination()

    load_all(build)
    erasure = erase_customers(
        warehouse, find_deleted_users(sources.read(USERS.source)), CLOSING_RUN
    )
    assert rows(erasure.report) >= to_multiset(
        *[
            ("stg_order_items", 2, 1, 0, 20),
            ("stg_products", 1, 0, 0, 4),
            ("snp_orders", 0, 1, 0, None),
        ],
        *[
            ("mart_order_performance", 1, 1, 1, 10),
            ("mart_customer_acquisition", 1, 1, 0, 10),
        ],
    )
    assert user_ids_in_any_version(warehouse) == {1, 3, 4, None}
    files = list(to_local_path(warehouse.root).glob("*/stg_order_items/**/*.parquet"))
    files_with_user = (
        spark.read.parquet(*map(str, files))
        .where("user_id = 2")
        .select("_metadata.file_path")
        .collect()
    )
    assert all(
        any(
            to_local_path(folder) in to_local_path(path).parents
            for folder in erasure.obsolete_folders
        )
        for (path,) in files_with_user
    )

    versions = [table.current() for table in warehouse.tables()]
    erase_customers(
        warehouse,
        create_dataframe(spark, "user_id bigint", [(2,), (2,), (None,)]),
        CLOSING_RUN,
    )
    assert [table.current() for table in warehouse.tables()] == versions

    append_rows(
        source_dir,
        "raw_order_items",
        [item(5, user_id=2, created_at="2025-12-01", loaded_at="2025-12-02")],
    )
    append_rows(source_dir, "user_extracts", [user(2, extracted_at="2025-04-01")])
    append_rows(
        source_dir, "order_extracts", [order(2, user_id=2, extracted_at="2025-12-02")]
    )
    build(sources, warehouse, CLOSING_RUN, select=["staging"])
    load_all(follow_loads)
    assert user_ids_in_any_version(warehouse) == {1, 3, 4, None}
    assert rows(warehouse.table(STAGED_ITEMS).read(), "order_item_id") == to_multiset(
        (1,), (3,)
    )


def test_erasure_scans_once_each_to_search_rewrite_and_aggregate_and_refreshes_stale_mart(
    spark, warehouse, tmp_path
):
    erased_items = [
        item(2, user_id=2),
        item(2, user_id=2),
        item(3, user_id=2, created_at=None, sale_price=None),
    ]
    orders = [
        order(1, created_at="2025-01-01"),
        order(2, user_id=2),
        order(2, user_id=2),
        order(3, user_id=None),
    ]
    source_dir = write_source_tables(
        tmp_path / "shop",
        raw_order_items=[item(1), *erased_items, item(4, user_id=None)],
        **{
            "raw_orders": orders,
            "raw_users": [user(1), user(2, traffic_source=None)],
            "raw_products": [product(1)],
        },
        order_extracts=[row | {"extracted_at": "2025-12-01"} for row in orders],
    )
    build(Sources(spark, source_dir), warehouse, CLOSING_RUN)
    for snapshot in (USERS, ORDERS):
        catch_up(Sources(spark, source_dir), warehouse, snapshot)
    next_day_run = replace(CLOSING_RUN, at=at("2026-01-02"))
    with recorded_scans() as scans:
        users_df = create_dataframe(
            spark, "user_id bigint", [(2,), (2,), (None,), (99,)]
        )
        report = rows(erase_customers(warehouse, users_df, next_day_run).report)
    assert report == to_multiset(
        *[
            ("stg_orders", 2, 1, 0, 2),
            ("stg_order_items", 2, 2, 0, 20),
            ("stg_users", 1, 1, 0, 30),
        ],
        *[
            ("stg_products", 1, 0, 0, 4),
            (ENRICHED, 1, 2, 0, 6),
            (CUSTOMERS, 1, 1, 1, 10),
        ],
        *[
            ("mart_order_performance", 1, 1, 1, 10),
            ("mart_customer_acquisition", 1, 1, 0, 10),
        ],
        *[
            ("mart_product_category_returns", 1, 0, 1, 10),
            ("snp_orders", 2, 1, 0, None),
            ("snp_users", 0, 0, 0, None),
        ],
    )
    assert rows(
        get_stored_tables(warehouse)(CUSTOMERS), "user_id", "customer_tenure_days"
    ) == to_multiset((1, 215))
    expected_scans = {
        "stg_orders": 3,
        "stg_order_items": 3,
        "snp_orders": 3,
        "stg_products": 1,
    }
    assert {name: len(scans(name)) for name in expected_scans} == expected_scans


@pytest.fixture(scope="module")
def documentation(spark, odd_dir):
    return {
        (row.model, row.column_name): row
        for row in warehouse_documentation(spark, odd_dir).collect()
    }


def test_every_table_and_column_has_a_description(documentation):
    assert (
        len({model for model, _ in documentation}) == 12 and len(documentation) == 143
    )
    assert all(
        len(description.split()) > 3
        for row in documentation.values()
        for description in row[-2:]
    )
    assert sum(row.is_key for row in documentation.values()) == 9 + 2 * 3


def test_types_keys_inputs_and_checks_are_documented(documentation):
    metadata = {column: row[2:-2] for column, row in documentation.items()}
    assert metadata["stg_users", "user_id"] == (
        "bigint",
        True,
        "analytics_staging",
        42,
        "raw_users",
        "not_null,unique",
    )
    assert metadata[CUSTOMERS, "first_order_date"] == (
        "date",
        False,
        "analytics_marts",
        42,
        f"{ENRICHED},stg_users",
        "",
    )
    assert metadata["snp_products", "cost"][:3] == (
        "decimal(12,4)",
        False,
        "analytics_snapshots",
    )
