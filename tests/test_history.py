"""Test SCD Type 2 snapshots: incremental loads, failure recovery, and duplicate or out-of-order extracts."""

import pytest

from tests.compare import assert_matches_sql, rows
from tests.faults import FailingWarehouse, Stopped
from tests.shop import at
from tillhouse.history import expected_sql, queries
from tillhouse.history.snapshots import (
    PRODUCTS,
    SNAPSHOTS,
    apply_extract,
    catch_up,
    get_extract_times,
    get_last_applied_time,
    run_snapshots,
)
from tillhouse.sources import Sources
from tillhouse.storage.table import NO_MONTH_PARTITION


def test_snapshot_resumes_after_failure_and_never_rewrites_closed_versions(
    spark, warehouse, odd_dir
):
    sources = Sources(spark, odd_dir)
    table = warehouse.table(PRODUCTS.spec)
    extracts_df = sources.read(PRODUCTS.source)
    extract_times = get_extract_times(extracts_df)

    def get_extract(extracted_at):
        return extracts_df.where(f"extracted_at = TIMESTAMP_NTZ '{extracted_at}'").drop(
            "extracted_at"
        )

    for extracted_at in extract_times[:2]:
        apply_extract(warehouse, PRODUCTS, get_extract(extracted_at), extracted_at)
    with pytest.raises(Stopped):
        catch_up(
            sources,
            FailingWarehouse(spark, warehouse.root, before=lambda name, version: True),
            PRODUCTS,
        )
    state_after_failure = table.current()
    assert get_last_applied_time(warehouse, PRODUCTS) == extract_times[1]

    catch_up(sources, warehouse, PRODUCTS)
    assert_matches_sql(table.read(), expected_sql.SNP_PRODUCTS, odd_dir)
    closed_folders = state_after_failure.only(
        state_after_failure.months() - {NO_MONTH_PARTITION}
    ).folders
    assert closed_folders and set(closed_folders) <= set(table.current().folders)

    caught_up_state = table.current()
    apply_extract(
        warehouse, PRODUCTS, get_extract(extract_times[-1]), extract_times[-1]
    )
    catch_up(sources, warehouse, PRODUCTS)
    assert table.current() == caught_up_state
    with pytest.raises(ValueError, match="already holds"):
        apply_extract(
            warehouse, PRODUCTS, get_extract(extract_times[0]), extract_times[0]
        )

    apply_extract(
        warehouse,
        PRODUCTS,
        get_extract(extract_times[-1]).where("false"),
        at("2026-02-01"),
    )
    assert table.read().where("valid_to IS NULL").isEmpty()


def test_incremental_snapshots_match_full_history(spark, warehouse, odd_dir):
    run_snapshots(Sources(spark, odd_dir), warehouse)
    for name, snapshot in SNAPSHOTS.items():
        assert_matches_sql(
            warehouse.table(snapshot.spec).read(),
            getattr(expected_sql, name.upper()),
            odd_dir,
        )


def test_single_product_price_history_is_ordered_by_version(spark, odd_dir):
    versions = queries.snap_price_history(spark, odd_dir, product_id=3).collect()
    assert [(row.id, row.version_no) for row in versions] == [
        (3, index + 1) for index in range(len(versions))
    ]
    assert (
        len(versions) == rows(queries.snap_price_history(spark, odd_dir), "id")[3,] > 1
    )
