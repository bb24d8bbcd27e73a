"""Tests for ad hoc metric queries, using sales data small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.compare import to_multiset, rows, scan_metrics
from tests.shop import item, product, user, write_source_tables
from tillhouse.metrics import Between, MetricRequestError, accumulate, query_metrics
from tillhouse.metrics.definitions import METRICS
from tillhouse.plans.build import build
from tillhouse.plans.tables import (
    CUSTOMERS,
    ENRICHED,
    get_derived_tables,
    get_stored_tables,
    include_upstream_tables,
)
from tillhouse.settings import CLOSING_RUN
from tillhouse.sources import Sources
from tillhouse.storage import Warehouse

DECEMBER = date(2024, 12, 1)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in range(1, 5))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    sales = [
        item(1, created_at="2024-12-05", sale_price="5"),
        item(2, created_at="2025-01-28", sale_price="10"),
        item(3, created_at="2025-01-31", sale_price="30", order_id=2),
        item(4, created_at="2025-02-28", sale_price="60", user_id=2),
        item(5, created_at="2025-02-28", sale_price="7", status="Returned"),
        item(6, created_at="2025-04-01", sale_price="20", user_id=2),
        item(7, created_at=None, sale_price="1"),
    ]
    users = [user(1), user(2, traffic_source=None, age=50), user(3)]
    source_data = {
        "raw_order_items": sales,
        "raw_users": users,
        "raw_products": [product(1)],
    }
    sources = Sources(
        spark, write_source_tables(tmp_path_factory.mktemp("sales"), **source_data)
    )
    return get_derived_tables(sources, CLOSING_RUN, computed_once=[ENRICHED, CUSTOMERS])


def test_twelve_metrics_are_defined():
    assert len(METRICS) == 12


def test_mom_growth_uses_prior_calendar_month_even_outside_time_filter(tables):
    since_february = {"order_day": Between(FEBRUARY)}
    result_df = query_metrics(
        tables, ["revenue", "revenue_mom_growth"], grain="month", where=since_february
    )
    assert rows(result_df) == to_multiset((FEBRUARY, 60, 50), (APRIL, 20, None))


def test_prior_revenue_uses_same_day_of_previous_month(tables):
    result_df = query_metrics(
        tables,
        ["prior_revenue"],
        by=["order_day"],
        where={"order_day__month": FEBRUARY},
    )
    assert rows(result_df) == to_multiset((date(2025, 2, 28), 10))


@pytest.fixture(scope="module")
def daily_sales(spark, tmp_path_factory):
    """Build a warehouse with one sale per day from January to June, priced at 100 * month + day."""
    days = [JANUARY + timedelta(days=offset) for offset in range(181)]
    sales = [
        item(n, created_at=str(day), sale_price=f"{100 * day.month + day.day}")
        for n, day in enumerate(days)
    ]
    base_dir = tmp_path_factory.mktemp("daily")
    sales.append(item(999, created_at=None))
    source_data = {
        "raw_order_items": sales,
        "raw_users": [user(1)],
        "raw_products": [product(1)],
    }
    warehouse = Warehouse(spark, base_dir / "warehouse")
    build(
        Sources(spark, write_source_tables(base_dir, **source_data)),
        warehouse,
        CLOSING_RUN,
        select=include_upstream_tables([ENRICHED]),
    )
    return get_stored_tables(warehouse)


def expected_revenue(month, days):
    return sum(100 * month + day for day in days)


def query_revenue_comparison(tables, **request):
    return {
        row[:-2]: row[-2:]
        for row in query_metrics(
            tables, ["revenue", "prior_revenue"], **request
        ).collect()
    }


def test_daily_prior_revenue_is_consistent_between_grouping_and_filtering(daily_sales):
    by_day = query_revenue_comparison(daily_sales, grain="day")
    assert (
        len(by_day) == 182
        and by_day[None,] == (10, None)
        and by_day[date(2025, 1, 9),] == (109, None)
    )
    for day, prior_revenue in [
        (date(2025, 2, 28), 128),
        (date(2025, 3, 31), 228),
        (date(2025, 4, 30), 330),
    ]:
        filtered = query_revenue_comparison(daily_sales, where={"order_day": str(day)})
        assert (
            by_day[day,] == filtered[()] == (100 * day.month + day.day, prior_revenue)
        )


def test_prior_period_of_month_end_week_spans_seven_days(daily_sales):
    monday = date(2025, 3, 24)
    expected = (
        expected_revenue(3, range(24, 31)),
        expected_revenue(2, range(24, 29)) + expected_revenue(3, [1, 2]),
    )
    assert query_revenue_comparison(daily_sales, grain="week")[monday,] == expected
    assert (
        query_revenue_comparison(daily_sales, where={"order_day__week": monday})[()]
        == expected
    )
    assert (
        query_revenue_comparison(
            daily_sales, where={"order_day": Between(monday, date(2025, 3, 30))}
        )[()]
        == expected
    )


def test_prior_revenue_by_weekday_uses_same_weekday_of_previous_month(daily_sales):
    june = date(2025, 6, 1)
    expected = (
        expected_revenue(6, [2, 9, 16, 23, 30]),
        expected_revenue(5, [5, 12, 19, 26]),
    )
    assert (
        query_revenue_comparison(
            daily_sales, grain="month", by=["order_day__day_of_week"]
        )[june, 1]
        == expected
    )
    assert (
        query_revenue_comparison(
            daily_sales, where={"order_day__month": june, "order_day__day_of_week": 1}
        )[()]
        == expected
    )


def test_prior_period_is_full_month_or_same_day_count_for_partial_month(daily_sales):
    january, february, march = (
        expected_revenue(month, range(1, num_days + 1))
        for month, num_days in [(1, 31), (2, 28), (3, 31)]
    )
    assert query_revenue_comparison(
        daily_sales, where={"order_day": Between(FEBRUARY, date(2025, 2, 28))}
    )[()] == (february, january)
    assert query_revenue_comparison(daily_sales, by=["order_day__month_of_year"])[
        2,
    ] == (february, january)
    assert query_revenue_comparison(
        daily_sales,
        grain="month",
        where={"order_day": Between(MARCH, date(2025, 4, 10))},
    ) == {
        (MARCH,): (march, february),
        (APRIL,): (
            expected_revenue(4, range(1, 11)),
            expected_revenue(3, range(1, 11)),
        ),
    }


@pytest.mark.parametrize(
    ("metric", "where", "files_and_rows"),
    [
        ("revenue", {"order_day__month": MARCH}, (1, 31)),
        ("revenue_mom_growth", {"order_day__month": MARCH}, (2, 28 + 31)),
        ("orders", {"order_day__quarter": Between(date(2025, 1, 2))}, (3, 91)),
        ("revenue", {"order_day__month": [JANUARY, APRIL, None]}, (3, 31 + 30 + 1)),
    ],
)
def test_time_filter_prunes_partitions_and_scans_once(
    daily_sales, fixed_plans, metric, where, files_and_rows
):
    assert (
        scan_metrics(query_metrics(daily_sales, [metric], where=where))
        == files_and_rows
    )


def test_groups_and_filters_by_entities_and_dimensions(tables):
    by_order_df = query_metrics(
        tables,
        ["revenue"],
        by=["order", "country"],
        where={"customer": 2, "product": [1, 7]},
    )
    assert rows(by_order_df) == to_multiset((4, "Germany", 60), (6, "Germany", 20))
    by_customer_df = query_metrics(
        tables, ["return_rate", "customer_lifetime_value"], by=["customer"]
    )
    assert rows(by_customer_df) == to_multiset((1, 20, 46), (2, 0, 80), (3, None, 0))


def test_cumulative_metrics_fill_months_without_sales_per_channel(tables):
    result_df = accumulate(
        tables, ["revenue"], "month", by=["acquisition_channel"]
    ).where("year(period_start) = 2025")
    assert rows(result_df) == to_multiset(
        *[
            (JANUARY, "Search", 40),
            (FEBRUARY, "Search", 40),
            (MARCH, "Search", 40),
            (APRIL, "Search", 40),
        ],
        *[
            (JANUARY, None, 0),
            (FEBRUARY, None, 60),
            (MARCH, None, 60),
            (APRIL, None, 80),
        ],
    )


def test_filters_support_lists_nulls_and_customer_dimensions(tables):
    assert rows(
        query_metrics(
            tables, ["revenue"], where={"acquisition_channel": ["Email", None]}
        )
    ) == to_multiset((80,))
    assert rows(
        query_metrics(
            tables, ["orders"], by=["age"], where={"age": Between(greatest=40)}
        )
    ) == to_multiset(("30", 3))


def test_item_and_customer_metrics_match_on_null_dimension_values(tables):
    result_df = query_metrics(
        tables, ["revenue", "customer_lifetime_value"], by=["acquisition_channel"]
    )
    assert rows(result_df) == to_multiset(("Search", 46, 23), (None, 80, 80))


def test_cumulative_metrics_reset_yearly_and_use_weighted_rates(tables):
    result_df = accumulate(tables, ["revenue", "return_rate"], "month")
    assert rows(result_df) == to_multiset(
        (DECEMBER, 5, 0),
        (JANUARY, 40, 0),
        (FEBRUARY, 100, 25),
        (MARCH, 100, 25),
        (APRIL, 120, Decimal("20")),
    )
    assert rows(
        accumulate(tables, ["revenue"], "year", within=None), "revenue"
    ) == to_multiset((5,), (125,))
    with pytest.raises(MetricRequestError, match="order_count"):
        accumulate(tables, ["average_order_value"], "month")


@pytest.mark.parametrize(
    ("request_", "complaint"),
    [
        ({"metrics": []}, "at least one metric"),
        ({"metrics": ["profit"]}, "unknown metric"),
        ({"metrics": ["revenue"], "by": ["email"]}, "unknown dimension"),
        ({"metrics": ["revenue"], "grain": "decade"}, "unknown time grain"),
        ({"metrics": ["customer_lifetime_value"], "by": ["brand"]}, "item dimension"),
        (
            {"metrics": ["active_customer_count"], "where": {"order_day": JANUARY}},
            "item dimension",
        ),
        ({"metrics": ["customer_lifetime_value"], "by": ["order"]}, "item dimension"),
        (
            {"metrics": ["active_customer_count"], "where": {"product": 1}},
            "item dimension",
        ),
        ({"metrics": ["revenue"], "where": {"order_day": "soon"}}, "takes dates"),
        ({"metrics": ["revenue_mom_growth"], "by": ["brand"]}, "needs a time grain"),
    ],
)
def test_rejects_invalid_metric_requests(tables, request_, complaint):
    with pytest.raises(MetricRequestError, match=complaint):
        query_metrics(tables, **request_)
