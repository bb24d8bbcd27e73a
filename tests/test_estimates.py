"""Test that approximate aggregates stay within their stated error bounds of the exact values."""

import pytest

from tests.compare import run_sql
from tests.conftest import side_by_side
from tillhouse.analytics import expected_sql, queries


def check_distinct_counts(approx_df, sql, source_dir, num_exact_columns):
    exact_counts = {
        row[:num_exact_columns]: row[num_exact_columns:]
        for row in run_sql(sql, source_dir)[1]
    }
    estimates = approx_df.collect()
    assert len(estimates) == len(exact_counts)
    for row in estimates:
        assert row[num_exact_columns:] == pytest.approx(
            exact_counts[row[:num_exact_columns]], rel=0.05, abs=2
        )


def check_cube(spark, source_dir):
    check_distinct_counts(
        queries.approx_buyers_cube(spark, source_dir),
        expected_sql.EXACT_BUYERS_CUBE,
        source_dir,
        5,
    )


def check_rolling(spark, source_dir):
    approx_df = queries.approx_rolling_active_customers(spark, source_dir)
    check_distinct_counts(
        approx_df, expected_sql.EXACT_ROLLING_ACTIVE_CUSTOMERS, source_dir, 2
    )


def check_quantiles(spark, source_dir):
    groups = {
        (month, channel): values
        for month, channel, values in run_sql(expected_sql.ORDER_VALUES, source_dir)[1]
    }
    estimates = queries.approx_order_value_quantiles(spark, source_dir).collect()
    assert len(estimates) == len(groups)
    for month, channel, order_count, *quantiles in estimates:
        values = groups[month, channel]
        assert order_count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.005) * order_count
            )
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.005) * order_count
            )


@pytest.fixture(scope="module")
def checked(request, spark, data_dir, odd_dir, empty_dir):
    source_dirs = {
        "ordinary": str(data_dir / "sf0.1"),
        "odd": odd_dir,
        "empty": empty_dir,
    }
    with side_by_side(
        request, lambda check, tables: check(spark, source_dirs[tables])
    ) as get_result:
        yield get_result


@pytest.mark.parametrize("tables", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize("check", [check_cube, check_rolling, check_quantiles])
def test_estimates_are_within_error_bounds(checked, check, tables):
    checked(check=check, tables=tables)
