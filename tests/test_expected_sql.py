"""Test that queries match the rows and types of their reference SQL on typical, edge-case and empty datasets."""

from importlib import import_module

import pytest

from tests.compare import assert_matches_sql
from tests.conftest import side_by_side


def _discover_queries_with_sql():
    for package in (
        "plans",
        "history",
        "metrics",
        "quality",
        "analytics",
        "streaming",
        "governance",
    ):
        queries, expected = (
            import_module(f"tillhouse.{package}.{module}")
            for module in ("queries", "expected_sql")
        )
        for name, sql in vars(expected).items():
            if name.isupper() and callable(getattr(queries, name.lower(), None)):
                yield name.lower(), (getattr(queries, name.lower()), sql)


QUERIES_WITH_SQL = dict(_discover_queries_with_sql())


@pytest.fixture(scope="module")
def comparison(request, spark, data_dir, odd_dir, empty_dir):
    source_dirs = {
        "ordinary": str(data_dir / "sf0.01"),
        "odd": odd_dir,
        "empty": empty_dir,
    }

    def compare(name, tables):
        query, sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, source_dirs[tables]), sql, source_dirs[tables])

    with side_by_side(request, compare) as get_result:
        yield get_result


def test_all_queries_with_reference_sql_are_discovered():
    assert len(QUERIES_WITH_SQL) == 104


@pytest.mark.parametrize("tables", ["ordinary", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparison, name, tables):
    comparison(name=name, tables=tables)
