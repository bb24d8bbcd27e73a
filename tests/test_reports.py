"""Tests for the reports, using synthetic datasets small enough to verify by hand."""

from datetime import date

import pytest

from tests.compare import to_multiset, rows
from tests.shop import at, item, order, product, user, write_source_tables
from tillhouse.analytics import queries as analytics
from tillhouse.history import queries as history
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality


@pytest.fixture
def shop(tmp_path):
    def write_sources(**tables):
        return write_source_tables(
            tmp_path / "shop",
            **{"raw_users": [user(1)], "raw_products": [product(1)]} | tables,
        )

    return write_sources


def build_extract_rows(row_factory, key, column, values_by_day):
    """Build one extract row per day for `key`, with `column` set to that day's value."""
    return [
        row_factory(key, extracted_at=day, **{column: value})
        for day, value in values_by_day.items()
    ]


def test_price_change_uses_load_time_and_unobserved_weeks_are_null(spark, shop):
    days = ("2025-03-01", "2025-07-01", "2025-10-01", "2026-01-01")
    prices = {
        1: ("10", "10", "12", "12"),
        2: ("10", "8", "8", "8"),
        3: ("10", "10", "10", "15"),
    }
    sales = [
        (1, "2025-01-10"),
        (1, "2025-07-17"),
        (1, "2025-07-18"),
        (1, "2025-08-14"),
        (1, "2025-08-15"),
    ]
    sales += [
        (1, "2025-09-12"),
        (2, "2025-02-28"),
        (2, "2025-06-30"),
        (3, "2025-09-30"),
        (3, "2025-12-31"),
    ]
    product_updates = [
        product(1, retail_price="12", loaded_at=day)
        for day in ("2025-08-15", "2025-09-20")
    ]
    source_dir = shop(
        product_extracts=[
            product(key, extracted_at=day, retail_price=price)
            for key in prices
            for day, price in zip(days, prices[key])
        ],
        raw_products=[
            product(1),
            product(2, retail_price="8"),
            product(3),
            *product_updates,
        ],
        raw_order_items=[
            item(item_id, product_id=key, created_at=day)
            for item_id, (key, day) in enumerate(sales)
        ],
    )
    assert rows(history.snap_price_change_response(spark, source_dir)) == to_multiset(
        (1, at("2025-08-15"), at("2025-08-15"), 10, 12, 2, 1, 20, 10),
        (2, at("2025-03-01"), at("2025-07-01"), 10, 8, 1, 0, 10, 0),
        (3, at("2025-10-01"), at("2026-01-01"), 10, 15, 1, None, 10, None),
    )


def test_discount_uses_retail_price_at_time_of_sale(spark, shop):
    sales = [
        item(1, created_at="2025-02-01"),
        item(2, created_at="2025-08-01"),
        item(3, created_at="2024-12-31"),
    ]
    source_dir = shop(
        product_extracts=build_extract_rows(
            product, 1, "retail_price", {"2025-01-01": "10", "2025-07-01": "20"}
        ),
        raw_products=[product(1, retail_price="20")],
        raw_order_items=[*sales, item(4, created_at="2025-02-01", sale_price="11")],
    )
    bands_df = analytics.discount_bands_by_category(spark, source_dir)
    assert rows(
        bands_df, "covered", "discount_from_pct", "item_count", "revenue", "discount"
    ) == to_multiset(
        (True, 0, 1, 10, 0),
        (True, 50, 1, 10, 10),
        (False, None, 1, 10, None),
        (True, None, 1, 11, -1),
    )


def test_late_arrival_profile_ignores_unchanged_resends_but_counts_new_milestones(
    spark, shop
):
    def make_loaded_item(item_id, loaded_at, **overrides):
        return item(item_id, created_at="2025-08-01", loaded_at=loaded_at, **overrides)

    raw_items = [item(1), item(1, loaded_at="2025-12-01")]
    raw_items += [
        make_loaded_item(2, "2025-08-02"),
        make_loaded_item(2, "2025-11-01", status=" complete"),
    ]
    raw_items += [
        make_loaded_item(3, "2025-08-02"),
        make_loaded_item(3, "2025-08-11", delivered_at="2025-08-10"),
    ]
    profile_df = analytics.late_arrival_profile(spark, shop(raw_order_items=raw_items))
    assert rows(profile_df) == to_multiset((1, 1, 10, 50), (10, 1, 10, 100))


def test_order_backlog_includes_extracts_without_changes(spark, shop):
    day1, day2, day3 = days = ("2025-12-01", "2025-12-02", "2025-12-03")
    extracts = build_extract_rows(
        order, 1, "status", dict(zip(days, ["Processing", "Processing", "Shipped"]))
    )
    extracts += build_extract_rows(
        order, 2, "status", {day1: "processing", day2: "processing"}
    )
    assert rows(
        history.snap_order_backlog(spark, shop(order_extracts=extracts))
    ) == to_multiset(
        (at(day1), "Processing", 2),
        (at(day2), "Processing", 2),
        (at(day3), "Shipped", 1),
    )


def test_late_items_and_returns_restate_order_month_revenue(spark, shop):
    raw_items = [
        item(1),
        *(
            item(2, sale_price="5", loaded_at=day)
            for day in ("2025-08-03", "2025-10-01")
        ),
    ]
    raw_items += [
        item(1, status="Returned", loaded_at="2025-09-09"),
        item(3, user_id=99),
    ]
    june = date(2025, 6, 1)
    assert rows(
        analytics.revenue_restatements(spark, shop(raw_order_items=raw_items))
    ) == to_multiset(
        (june, date(2025, 7, 1), 1, 10, 10),
        (june, date(2025, 8, 1), 1, 5, 15),
        (june, date(2025, 9, 1), -1, -10, 5),
    )


def test_conversion_counts_only_customers_observed_for_full_horizon(spark, shop):
    users = [
        user(1, created_at="2025-05-25"),
        user(2, created_at="2025-05-01"),
        user(3, created_at="2025-12-20"),
    ]
    source_dir = shop(raw_users=users, raw_order_items=[item(1), item(2, user_id=2)])
    maturity_df = analytics.channel_conversion_maturity(spark, source_dir)
    assert rows(
        maturity_df, "horizon_days", "mature_customers", "converted_customers"
    ) == to_multiset((7, 3, 1), (30, 2, 1), (90, 2, 2))


def test_staging_is_reconciled_against_cleaned_latest_extract(spark, shop):
    latest_users = [user(1, country=" GERMANY"), user(2, country="Spain"), user(4)]
    extracts = [row | {"extracted_at": "2026-01-01"} for row in latest_users] + [
        user(3, extracted_at="2025-01-01")
    ]
    source_dir = shop(raw_users=[user(1), user(2), user(3)], user_extracts=extracts)
    report_df = quality.dq_staging_against_extracts(spark, source_dir)
    assert rows(
        report_df.where(
            "model = 'stg_users' AND column_name IN ('country', 'age')"
        ).drop("model")
    ) == to_multiset(("country", 1, 1, 2, 1), ("age", 1, 1, 2, 0))


def test_fulfilment_timeline_counts_out_of_order_and_missing_timestamps(spark, shop):
    orders = [
        order(1, shipped_at="2025-06-02", delivered_at="2025-06-03"),
        order(2, shipped_at="2025-05-31"),
    ]
    report_df = quality.dq_fulfilment_timeline(
        spark, shop(raw_orders=[*orders, order(3, status="Shipped")])
    )
    assert rows(report_df.where("model = 'stg_orders'").drop("model")) == to_multiset(
        *[("in_sequence", "shipped_at", 2, 1), ("in_sequence", "delivered_at", 1, 0)],
        ("in_sequence", "returned_at", 0, 0),
        *[("fits_status", "shipped_at", 1, 1), ("fits_status", "delivered_at", 2, 1)],
    )


def test_column_profile_distinguishes_nulls_from_empty_strings(spark, shop):
    source_dir = shop(
        raw_users=[user(1, city="oslo"), user(2, city=" ", age=9), user(3)]
    )
    profile_df = plans.warehouse_column_profile(spark, source_dir)
    assert rows(
        profile_df.where("model = 'stg_users' AND column_name IN ('city', 'age')").drop(
            "model"
        )
    ) == to_multiset(
        ("city", "string", 3, 1, 1, "", "Oslo"), ("age", "bigint", 3, 0, 0, "9", "30")
    )
