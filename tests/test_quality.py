"""Test that data quality checks detect injected faults and gate releases accordingly. All PII is synthetic."""

import shutil
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import to_multiset, create_dataframe, rows, shuffle_metrics
from tests.faults import copy_warehouse
from tests.scans import recorded_scans
from tests.shop import append_rows, at, item, order, product, user, write_source_tables
from tillhouse.history.snapshots import SNAPSHOTS
from tillhouse.plans.audit import get_current_versions
from tillhouse.plans.tables import CUSTOMERS, ENRICHED, get_stored_tables
from tillhouse.quality import suite
from tillhouse.quality.audits import no_personal_data
from tillhouse.quality.checks import (
    AcceptedValues,
    ForeignKey,
    Unique,
    accepted_range,
    count_failures,
    not_null,
)
from tillhouse.quality.freshness import check_source_freshness
from tillhouse.quality.histories import check_history_integrity
from tillhouse.quality.release import run_gated_build
from tillhouse.settings import CLOSING_RUN, DECEMBER_RUN
from tillhouse.sources import Sources
from tillhouse.storage import Warehouse


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory):
    """Release data that is valid except for a missing return timestamp. An orphan order arrives in mid-December."""
    items = [
        item(1),
        item(2, order_id=1, status="Returned"),
        item(3, order_id=1, status="Cancelled"),
    ]
    source_data = {
        "raw_order_items": items,
        "raw_orders": [order(1)],
        "raw_users": [user(1), user(2)],
    }
    source_dir = write_source_tables(
        tmp_path_factory.mktemp("sound"), raw_products=[product(1)], **source_data
    )
    append_rows(
        source_dir, "raw_orders", [order(2, user_id=99, loaded_at="2025-12-15")]
    )
    sources = Sources(spark, source_dir)
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("released"))
    assert run_gated_build(sources, warehouse, DECEMBER_RUN).passed
    return sources, warehouse


def test_suite_has_expected_check_counts():
    check_counts = Counter(
        check.name for check in suite.get_warehouse_checks(CLOSING_RUN)
    )
    expected_generic_counts = {
        "unique": 9,
        "not_null": 39,
        "accepted_values": 4,
        "relationships": 4,
        "accepted_range": 12,
    }
    assert (
        check_counts.total() == 76
        and expected_generic_counts.items() <= check_counts.items()
    )


def test_warnings_are_reported_but_do_not_block(released):
    report = suite.check_warehouse(released[1], CLOSING_RUN)
    assert (report.passed, report.failed_checks, report.warned_checks) == (True, 0, 1)
    assert rows(
        report.results.where("status <> 'pass'"), "check_name", "status"
    ) == to_multiset(("returned_has_date", "warn"))


def test_checks_detect_transformation_errors(released):
    read_valid_table = get_stored_tables(released[1])
    corrupted_tables = {
        ENRICHED: read_valid_table(ENRICHED).withColumn("is_revenue_item", lit(True)),
        CUSTOMERS: read_valid_table(CUSTOMERS)
        .union(read_valid_table(CUSTOMERS))
        .withColumn("total_orders", lit(1)),
        "mart_customer_acquisition": read_valid_table(
            "mart_customer_acquisition"
        ).where("false"),
    }
    checks = [
        *suite.NOT_IN_REVENUE_CHECKS,
        suite.NEVER_ORDERED_ZERO_LTV_CHECK,
        suite.REVENUE_RECONCILIATION_CHECK,
    ]
    unique_check = suite.find_check(CLOSING_RUN, "unique", CUSTOMERS)

    def read_table(name):
        return (
            corrupted_tables[name]
            if name in corrupted_tables
            else read_valid_table(name)
        )

    assert rows(
        count_failures(read_table, [*checks, unique_check]),
        "check_name",
        "failing_rows",
    ) == to_multiset(
        ("cancelled_not_in_revenue", 1),
        ("returned_not_in_revenue", 1),
        ("never_ordered_zero_ltv", 2),
        ("revenue_reconciliation", 1),
        ("unique", 2),
    )
    assert rows(unique_check.violations(read_table)) == to_multiset((1, 1), (2, 1))

    corrupted_tables["stg_users"] = read_valid_table("stg_users").where("user_id = 2")
    foreign_key_check = suite.find_check(
        CLOSING_RUN, "relationships", "stg_order_items", "user_id"
    )
    assert (
        rows(foreign_key_check.violations(read_table)) == to_multiset((1, 3))
        and foreign_key_check.violations(read_valid_table).isEmpty()
    )


def test_failed_table_keeps_previous_version_and_does_not_block_independent_tables(
    released,
):
    sources, warehouse = released
    release = run_gated_build(sources, warehouse, CLOSING_RUN)
    assert not release.passed
    unreleased = {
        decision.model: decision.outcome
        for decision in release.decisions
        if decision.outcome != "released"
    }
    assert unreleased == {"stg_orders": "failed"}
    stale_tables = [
        name
        for name, version in get_current_versions(warehouse).items()
        if version.run_at != CLOSING_RUN.at
    ]
    assert stale_tables == ["stg_orders"]


def test_blocked_merge_is_retried_and_published_once_checks_pass(released, tmp_path):
    spark = released[0].spark
    sources = Sources(spark, shutil.copytree(released[0].folder, tmp_path / "shop"))
    warehouse = Warehouse(spark, copy_warehouse(released[1], tmp_path / "warehouse"))
    timestamps = {"created_at": "2025-12-20", "loaded_at": "2025-12-21"}
    append_rows(sources.folder, "raw_orders", [order(3, user_id=3, **timestamps)])
    assert not run_gated_build(
        sources, warehouse, CLOSING_RUN, full_refresh=False
    ).passed
    assert rows(get_stored_tables(warehouse)("stg_orders"), "order_id") == to_multiset(
        (1,)
    )

    append_rows(sources.folder, "raw_users", [user(3, **timestamps)])
    assert run_gated_build(sources, warehouse, CLOSING_RUN, full_refresh=False).passed
    assert rows(get_stored_tables(warehouse)("stg_orders"), "order_id") == to_multiset(
        (1,), (3,)
    )


def test_checks_can_be_limited_to_selected_tables(released):
    report = suite.check_warehouse(released[1], CLOSING_RUN, select=["stg_users"])
    assert rows(report.results, "model", "status") == to_multiset(
        *[("stg_users", "pass")] * 3
    )


def test_freshness_status_uses_unrounded_age(spark, tmp_path):
    source_data = {
        "raw_orders": [order(1, created_at="2025-12-31 22:00")],
        "raw_order_items": [
            item(1, created_at="2025-12-31 21:59:59.999999"),
            item(2, created_at=None),
        ],
        "raw_users": [user(1, created_at="2025-12-31 18:59:59")],
    }
    report_df = check_source_freshness(
        Sources(spark, write_source_tables(tmp_path, **source_data)),
        at("2026-01-01"),
        2,
        5,
    )
    assert rows(report_df, "source_table", "age_hours", "status") == to_multiset(
        ("raw_orders", 2, "pass"),
        ("raw_order_items", 2, "warn"),
        ("raw_users", 5, "error"),
        ("raw_products", None, "skipped"),
    )


def test_detects_pii_by_column_name_and_content(spark):
    user_rows = [
        (1, "Bonn", None),
        (2, "a.b@example.org", None),
        (3, "point(7.1 50.7)", None),
        (4, "Sale @ 5.00", 7.1),
    ]
    users_df = create_dataframe(
        spark,
        "user_id bigint, city string, longitude double",
        [*user_rows, (5, "Sale @ 5.00", None)],
    )
    assert rows(
        no_personal_data("users", users_df).violations(lambda name: users_df)
    ) == to_multiset((2,), (3,), (4,))


def test_detects_scd2_history_integrity_violations(spark):
    t1, t2, t3 = (at(f"2025-01-0{day}") for day in (1, 2, 3))
    versions = [
        *[(1, "a", t1, t2), (1, "b", t2, None), (2, "a", t1, t2), (2, "a", t3, None)],
        *[(3, "a", t1, None), (3, "b", t2, None), (4, "a", t1, t3), (4, "b", t2, None)],
        *[(5, None, t1, t2), (5, None, t2, None), (6, "a", t2, t2)],
    ]
    versions_df = create_dataframe(
        spark,
        "key bigint, value string, valid_from timestamp_ntz, valid_to timestamp_ntz",
        versions,
    )

    def get_history(name):
        snapshot = SNAPSHOTS[name]
        return versions_df.withColumns(
            {snapshot.key: col("key"), **dict.fromkeys(snapshot.tracked, col("value"))}
        )

    violation_counts = {"ends_after_start": 1, "no_overlap": 2, "opens_on_change": 1}
    expected = (
        (rule, name, len(versions), count)
        for name in SNAPSHOTS
        for rule, count in violation_counts.items()
    )
    assert rows(check_history_integrity(get_history)) == to_multiset(*expected)


def test_key_checks_count_individual_ids_only_near_failures(spark, fixed_plans):
    invalid_ids_df = create_dataframe(
        spark,
        "id bigint",
        [(-1,), (63,), (63,), (5000,), (2**63 - 1,), (-(2**63),), (None,), (None,)],
    )
    tables = {
        "parents": spark.range(-5000, 5000),
        "children": spark.range(-5000, 5000).union(invalid_ids_df),
    }
    checks = [Unique(model=name, column="id") for name in tables]
    checks.append(ForeignKey(model="children", column="id", parent="parents"))
    failure_counts_df = count_failures(tables.get, checks)
    assert sum(shuffle.rows for shuffle in shuffle_metrics(failure_counts_df)) < 1000
    assert rows(
        failure_counts_df,
        "check_name",
        "model",
        "checked_rows",
        "failing_rows",
        "failing_values",
    ) == to_multiset(
        ("unique", "parents", 10_000, 0, 0),
        ("unique", "children", 10_006, 3, 2),
        ("relationships", "children", 10_006, 3, 3),
    )


def test_only_tables_with_duplicate_failing_ids_are_scanned_twice(spark, tmp_path):
    rows_by_table = {
        "parents": [
            (1, "a", 5),
            (2, "x", -1),
            (3, "x", None),
            (None, None, None),
            (None, "", 0),
        ],
        "children": [
            (1, "a", 1),
            (1, "a", 1),
            (4, "b", 1),
            (4, None, -2),
            (900, "", 1),
            (900, "", 1),
            (None, "c", 1),
        ],
        "empty": [],
    }
    for name, data in rows_by_table.items():
        create_dataframe(
            spark, "id bigint, kind string, price bigint", data
        ).write.parquet(str(tmp_path / name))
    checks = [
        Unique(model="parents", column="id"),
        AcceptedValues(model="parents", column="kind", accepted=("a",)),
    ]
    checks += [
        ForeignKey(model=name, column="id", parent="parents")
        for name in ("children", "empty")
    ]
    checks += [Unique(model="children", column="kind")]
    checks += [
        check
        for name in rows_by_table
        for check in (not_null(name, "id"), accepted_range(name, "price", 0))
    ]
    with recorded_scans() as get_scans:
        failure_counts = rows(
            count_failures(
                lambda name: spark.read.parquet(str(tmp_path / name)), checks
            ).drop("severity")
        )
    assert failure_counts == to_multiset(
        *[
            ("unique", "parents", "id", 3, 0, 0),
            ("unique", "children", "kind", 6, 2, 2),
        ],
        ("accepted_values", "parents", "kind", 4, 3, 2),
        *[
            ("relationships", "children", "id", 6, 4, 2),
            ("relationships", "empty", "id", 0, 0, 0),
        ],
        *[
            ("not_null", "parents", "id", 5, 2, 0),
            ("accepted_range", "parents", "price", 3, 1, 0),
        ],
        *[
            ("not_null", "children", "id", 7, 1, 0),
            ("accepted_range", "children", "price", 7, 1, 0),
        ],
        *[
            ("not_null", "empty", "id", 0, 0, 0),
            ("accepted_range", "empty", "price", 0, 0, 0),
        ],
    )
    assert {name: len(get_scans(name)) for name in rows_by_table} == {
        "parents": 1,
        "children": 2,
        "empty": 1,
    }
