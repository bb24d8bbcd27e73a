"""Streaming results must match batch results despite out-of-order input and a failure after each table write."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import (
    assert_matches_sql,
    to_multiset,
    create_dataframe,
    rows,
    scan_metrics,
)
from tests.conftest import side_by_side
from tests.faults import FailingWarehouse, to_local_path
from tests.shop import (
    append_rows,
    item,
    generate_edge_case_tables,
    order,
    product,
    user,
    write_source_tables,
)
from tillhouse.operators.merge import having_keys, net
from tillhouse.plans.build import build
from tillhouse.session import run_concurrently
from tillhouse.settings import CLOSING_RUN
from tillhouse.sources import Sources
from tillhouse.storage import TableSpec, Warehouse
from tillhouse.storage.scratch import Scratch
from tillhouse.streaming import expected_sql, items, orders, sales
from tillhouse.streaming.batches import KeyedStateStore, MicroBatch, Pace

STREAMED_TABLES = ("raw_orders", "raw_order_items")
NUM_DELIVERIES = 3


def start_customer_value(sources, warehouse, pace):
    return sales.start_customer_value(sources, warehouse, CLOSING_RUN, pace)


# Job name -> (start function, target table spec, internal columns excluded from comparison, expected SQL).
JOBS = {
    "customer-value": (
        start_customer_value,
        sales.CUSTOMER_VALUE,
        (),
        expected_sql.STREAM_CUSTOMER_LIFETIME_VALUE,
    ),
    "order-completeness": (
        orders.start_order_completeness,
        orders.ORDER_COMPLETENESS,
        ("orders", "announcements"),
        expected_sql.STREAM_ORDER_COMPLETENESS,
    ),
    "daily-revenue": (
        sales.start_daily_revenue,
        sales.DAILY_REVENUE,
        (),
        expected_sql.STREAM_DAILY_REVENUE,
    ),
    "order-history": (
        orders.start_order_history,
        orders.ORDER_HISTORY,
        (),
        expected_sql.STREAM_ORDER_HISTORY,
    ),
    "order-items": (
        items.start_staged_items,
        items.STAGED_ITEMS,
        ("loaded_at",),
        expected_sql.STREAM_STG_ORDER_ITEMS,
    ),
    "load-monitor": (
        items.start_load_monitor,
        items.LOAD_MONITOR,
        (),
        expected_sql.STREAM_LOAD_MONITOR,
    ),
}


@pytest.fixture(scope="module")
def rough_run(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("streams")

    def run(job):
        start_query, spec, internal_columns, sql = JOBS[job]
        source_tables = generate_edge_case_tables(seed=2)
        failed_tables = set()
        feeds = {table: source_tables.pop(table) for table in STREAMED_TABLES}
        source_dir = write_source_tables(base_dir / job / "shop", **source_tables)

        def fail_once_per_table(name, version):
            should_fail = version.batch_id == 1 and name not in failed_tables
            failed_tables.update([name] if should_fail else [])
            return should_fail

        sources = Sources(spark, source_dir)
        warehouse = FailingWarehouse(
            spark, base_dir / job / "warehouse", after=fail_once_per_table
        )
        if spec in (sales.CUSTOMER_VALUE, sales.DAILY_REVENUE):
            build(sources, warehouse, CLOSING_RUN, select=["stg_users", "stg_products"])
        for feed in feeds.values():
            random.Random(job).shuffle(feed)
        for delivery in range(NUM_DELIVERIES):
            for table, feed in feeds.items():
                append_rows(source_dir, table, feed[delivery::NUM_DELIVERIES])
            run_with_restarts(
                lambda: start_query(
                    sources, warehouse, Pace(batches_per_compaction=NUM_DELIVERIES - 1)
                )
            )
        assert failed_tables == {
            table.spec.name
            for table in warehouse.tables()
            if table.spec.schema == spec.schema
        }
        assert_matches_sql(
            warehouse.table(spec).read().drop(*internal_columns), sql, source_dir
        )

    with side_by_side(request, run) as result:
        yield result


def run_with_restarts(start_query):
    while True:
        try:
            return start_query().awaitTermination()
        except StreamingQueryException as error:
            if "tests.faults.Stopped" not in str(error):
                raise


@pytest.mark.parametrize("job", JOBS)
def test_arrival_order_and_restarts_do_not_change_the_result(rough_run, job):
    rough_run(job=job)


def test_running_stream_processes_one_file_per_batch(spark, warehouse, tmp_path):
    source_dir = write_source_tables(
        tmp_path / "shop", raw_order_items=[item(1, status="Shipped")]
    )
    table = warehouse.table(items.STAGED_ITEMS)
    trigger = Pace(files_per_batch=1, interval="100 milliseconds")
    query = items.start_staged_items(Sources(spark, source_dir), warehouse, trigger)
    try:
        query.processAllAvailable()
        assert rows(table.read(), "order_item_id", "item_status") == to_multiset(
            (1, "Shipped")
        )
        append_rows(
            source_dir,
            "raw_order_items",
            [item(1, status="Returned", loaded_at="2025-09-01")],
        )
        append_rows(
            source_dir, "raw_order_items", [item(1, loaded_at="2025-08-01"), item(2)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(table.read(), "order_item_id", "item_status") == to_multiset(
        (1, "Returned"), (2, "Complete")
    )
    assert [version.batch_id for version in table.versions()] == [0, 1, 2]


def test_state_store_appends_once_per_batch_and_compacts_periodically(spark, warehouse):
    state_store = KeyedStateStore("stock", ["key"], partial(net, key=["key"]))
    folders = []
    with Scratch(spark) as scratch:
        for batch_id, amount in [(0, 5), (1, 2), (2, -7), (2, -7)]:
            deltas_df = create_dataframe(
                spark, "key bigint, amount bigint", [(1, amount), (10 + batch_id, 1)]
            )
            state_update = MicroBatch(
                batch_id, warehouse, scratch, Pace(batches_per_compaction=2)
            ).book(state_store, deltas_df)
            folders.append(warehouse.table(state_store.spec).current().folders)
        assert rows(state_update.changes) == to_multiset((1, 7, -1), (12, 1, 1))
    assert (
        folders[1][:1] == folders[0]
        and not set(folders[1]) & set(folders[2])
        and folders[3] == folders[2]
    )
    assert rows(
        state_store.settle(warehouse.table(state_store.spec).read())
    ) == to_multiset((10, 1), (11, 1), (12, 1))


HISTORY_ROWS = 3000


@pytest.fixture(scope="module")
def small_load(request, spark, tmp_path_factory):
    """Run a backfill, then a six-row increment that updates the oldest order, and count the rows the latter writes."""
    base_dir = tmp_path_factory.mktemp("loads")

    def run(job):
        start_query, spec, internal_columns, sql = JOBS[job]
        ids = range(1, HISTORY_ROWS + 1)
        latest_load = {"loaded_at": "2025-12-31"}
        source_dir = write_source_tables(
            base_dir / job / "shop",
            raw_order_items=[
                item(n, user_id=n, created_at=f"2025-0{1 + n % 6}-{10 + n % 17}")
                for n in ids
            ],
            **{
                "raw_orders": list(map(order, ids)),
                "raw_users": list(map(user, ids)),
                "raw_products": [product(1)],
            },
        )
        sources = Sources(spark, source_dir)
        warehouse = Warehouse(spark, base_dir / job / "warehouse")
        build(sources, warehouse, CLOSING_RUN, select=["stg_users", "stg_products"])
        start_query(sources, warehouse, Pace()).awaitTermination()
        existing_files = set(to_local_path(warehouse.root).rglob("*.parquet"))

        returned = {"status": "Returned", "created_at": "2025-06-30", **latest_load}
        append_rows(
            source_dir,
            "raw_order_items",
            [item(1, **returned), item(5000, **latest_load), item(5001, **latest_load)],
        )
        append_rows(
            source_dir,
            "raw_orders",
            [order(1, **returned), order(2, **latest_load), order(5000, **latest_load)],
        )
        start_query(sources, warehouse, Pace()).awaitTermination()
        table = warehouse.table(spec)
        for actual_df in (table.read(), spark.sql(table.as_sql())):
            assert_matches_sql(actual_df.drop(*internal_columns), sql, source_dir)
        return sum(
            pq.read_metadata(path).num_rows
            for path in set(to_local_path(warehouse.root).rglob("*.parquet"))
            - existing_files
        )

    with side_by_side(request, run) as result:
        yield result


@pytest.mark.parametrize("job", JOBS)
def test_incremental_load_after_backfill_writes_few_rows(small_load, job):
    assert 0 < small_load(job=job) <= 3 * 6


def test_micro_batch_prunes_scans_by_key_range(
    spark, warehouse, fixed_plans, monkeypatch
):
    scanned_dfs = []

    def having_keys_spy(stored_df, *args):
        scanned_dfs.append(stored_df)
        return having_keys(stored_df, *args)

    monkeypatch.setattr("tillhouse.streaming.batches.having_keys", having_keys_spy)
    state_store = KeyedStateStore("stock", ["key"], partial(net, key=["key"]))
    target = TableSpec("shop", "levels")
    history_df = spark.range(800_000).selectExpr("id AS key", "1L AS amount")
    with Scratch(spark) as scratch:
        for batch_id, deltas_df in enumerate(
            [history_df, history_df.where("key IN (3, 799000, 799999)")]
        ):
            batch = MicroBatch(batch_id, warehouse, scratch, Pace())
            batch.merge(target, batch.book(state_store, deltas_df).after, ["key"])
    assert len(scanned_dfs) == 2 and all(
        3 <= scan_metrics(df)[1] < 80_000 for df in scanned_dfs
    )
    assert rows(warehouse.table(target).read().where("amount > 1")) == to_multiset(
        (3, 2), (799_000, 2), (799_999, 2)
    )


def test_compaction_does_not_rewrite_large_base_folder(spark, warehouse):
    target = TableSpec("shop", "levels")
    base_folders = set()
    with Scratch(spark) as scratch:
        for batch_id, num_keys in enumerate([50_000, 1, 1, 1, 1]):
            levels_df = spark.range(num_keys).selectExpr(
                "id AS key", f"{batch_id} AS level"
            )
            MicroBatch(
                batch_id, warehouse, scratch, Pace(batches_per_compaction=3)
            ).merge(target, levels_df, ["key"])
            base_folder, *delta_folders = warehouse.table(target).current().folders
            base_folders.add(base_folder)
    assert len(base_folders) == 1 and len(delta_folders) == 2
    assert rows(warehouse.table(target).read().groupBy("level").count()) == to_multiset(
        (0, 49_999), (4, 1)
    )


def test_concurrent_monitors_leave_session_conf_unchanged(spark, odd_dir, tmp_path):
    def run_monitor(name):
        query = items.start_load_monitor(
            Sources(spark, odd_dir), Warehouse(spark, tmp_path / name)
        )
        query.awaitTermination()
        return query.recentProgress[0].stateOperators[0].numShufflePartitions

    original_conf = spark.conf.getAll
    assert (
        run_concurrently(spark, run_monitor, ["one", "other"])
        == [items.MONITOR_STATE_PARTITIONS] * 2
    )
    assert spark.conf.getAll == original_conf
