"""Test that table commits are atomic and merges rewrite only the affected partitions."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.compare import to_multiset, create_dataframe, rows
from tests.conftest import configured
from tests.faults import to_local_path
from tests.shop import at
from tillhouse.storage import PersonalDataError, TableNotStoredError, TableSpec
from tillhouse.storage.scratch import Scratch, materialize, scratch_scope
from tillhouse.storage.table import NO_MONTH_PARTITION

SCHEMA = "id bigint, created_at timestamp_ntz"
JANUARY, FEBRUARY, MARCH = (at(f"2025-0{month}-28 23:59") for month in (1, 2, 3))
INITIAL_ROWS = [(1, JANUARY), (2, FEBRUARY), (3, FEBRUARY), (4, None)]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table(TableSpec("shop", "events", by_month_of="created_at"))
    table.publish(table.draft(create_dataframe(spark, SCHEMA, INITIAL_ROWS)))
    return table


def test_merge_rewrites_only_matched_partitions_and_is_invisible_until_published(
    spark, table
):
    base_version = table.current()
    pre_merge_df = table.read()
    draft = table.draft_merge(
        create_dataframe(spark, SCHEMA, [(2, MARCH), (5, JANUARY)]), ["id"]
    )
    assert table.current() == base_version

    table.publish(draft)
    assert rows(table.read()) == to_multiset(
        (1, JANUARY), (2, MARCH), (3, FEBRUARY), (4, None), (5, JANUARY)
    )
    assert rows(pre_merge_df) == to_multiset(*INITIAL_ROWS)
    assert set(base_version.folders) & set(draft.folders) == set(
        base_version.only([202501, NO_MONTH_PARTITION]).folders
    )
    assert table.unused_folders() == [
        f"{table.path}/{folder}" for folder in base_version.only([202502]).folders
    ]
    assert table.latest("created_at") == MARCH


def test_insert_only_merge_appends_to_partition_until_compaction_threshold(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tillhouse.storage.table.FOLDERS_PER_MONTH", 3)
    folder_counts = []
    for row_id in (5, 6, 7):
        version = table.publish(
            table.draft_merge(
                create_dataframe(spark, SCHEMA, [(row_id, JANUARY)]), ["id"]
            )
        )
        folder_counts.append(len(version.only([202501]).folders))
    assert folder_counts == [2, 3, 1]
    assert rows(table.read()) == to_multiset(
        *INITIAL_ROWS, (5, JANUARY), (6, JANUARY), (7, JANUARY)
    )


def test_large_write_keeps_partitioning_and_small_write_is_repartitioned_by_month(
    spark, table
):
    events_df = spark.range(0, 400, 1, 4).selectExpr(
        "id", f"TIMESTAMP_NTZ '{JANUARY}' AS created_at"
    )
    for threshold, expected_file_count in (("1k", 4), ("1m", 1)):
        with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            draft = table.draft(events_df)
        (folder,) = draft.folders
        assert (
            len(list(to_local_path(f"{table.path}/{folder}").glob("*.parquet")))
            == expected_file_count
        )
        assert rows(table.read(draft)) == rows(events_df)


def test_schema_change_rewrites_all_partitions_even_with_empty_batch(spark, table):
    table.publish(
        table.draft_merge(create_dataframe(spark, f"{SCHEMA}, note string", []), ["id"])
    )
    assert rows(table.read()) == to_multiset(*((*row, None) for row in INITIAL_ROWS))
    assert not set(table.versions()[0].folders) & set(table.current().folders)


def test_second_concurrent_writer_is_rejected(spark, table):
    first_draft, second_draft = (
        table.draft(create_dataframe(spark, SCHEMA, [(row_id, None)]))
        for row_id in (8, 9)
    )
    table.publish(first_draft)
    with pytest.raises(FileExistsError):
        table.publish(second_draft)
    assert rows(table.read()) == to_multiset((8, None))
    assert table.latest("created_at") is None


def test_current_returns_latest_published_version(table):
    for version_number in range(2, 14):
        table.publish(replace(table.current(), number=version_number))
        assert table.current().number == version_number


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="broken"):
        table.draft(
            table.read().selectExpr(
                "if(id = 3, raise_error('broken'), id) AS id", "created_at"
            )
        )
    assert rows(table.read()) == to_multiset(*INITIAL_ROWS)


def test_catalog_views_are_pinned_to_version_at_registration(spark, warehouse, table):
    assert warehouse.register() == ["shop.events"]
    table.publish(
        table.draft_merge(create_dataframe(spark, SCHEMA, [(2, MARCH)]), ["id"])
    )
    assert rows(spark.sql("SELECT * FROM shop.events")) == to_multiset(*INITIAL_ROWS)
    warehouse.register()
    assert (
        rows(spark.table("shop.events"))
        == rows(table.read())
        != to_multiset(*INITIAL_ROWS)
    )

    table.publish(table.draft(create_dataframe(spark, SCHEMA, [])))
    warehouse.register()
    assert (
        spark.table("shop.events").isEmpty()
        and spark.table("shop.events").dtypes == table.read().dtypes
    )


def test_register_rejects_empty_warehouse(warehouse):
    with pytest.raises(TableNotStoredError, match="no table is stored"):
        warehouse.register()


def test_pii_columns_are_rejected_before_writing(spark, warehouse):
    table = warehouse.table(TableSpec("shop", "people"))
    with pytest.raises(PersonalDataError, match="Email"):
        table.draft(spark.range(1).selectExpr("id", "'' AS Email"))
    with pytest.raises(TableNotStoredError):
        table.read()
    assert not to_local_path(table.path).exists()


def test_scratch_space_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(3)).count() == 3
        assert set(checkpoint_dir.iterdir()) == existing_paths | {Path(scratch.path)}
    assert set(checkpoint_dir.iterdir()) == existing_paths


def test_scratch_scope_removes_only_data_materialized_inside_it(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    outer_df = materialize(spark.range(3))
    existing_paths = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert materialize(outer_df).count() == 3
    assert set(checkpoint_dir.iterdir()) == existing_paths and outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_space_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        Scratch(SimpleNamespace(sparkContext=spark_context, conf={}))
