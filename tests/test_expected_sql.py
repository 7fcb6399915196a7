"""Check that every query with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql, settings, override_hot_key_threshold
from tradeloom.catalog import Query, discover_queries


def _get_queries_with_expected_sql() -> dict[str, tuple[Query, str]]:
    queries_with_sql = {}
    for package in (
        "sources",
        "ingest",
        "models",
        "plans",
        "quality",
        "analytics",
        "streaming",
    ):
        sql_module = importlib.import_module(f"tradeloom.{package}.expected_sql")
        for name, query in discover_queries(package).items():
            if hasattr(sql_module, name.upper()):
                queries_with_sql[name] = query, getattr(sql_module, name.upper())
    return queries_with_sql


QUERIES_WITH_EXPECTED_SQL = _get_queries_with_expected_sql()


def _run_selected_queries(request, spark, input_dir: str) -> dict[str, Future]:
    """Run the queries for this fixture's selected tests concurrently, since a single query leaves cores idle."""
    query_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, input_dir).toArrow(),
                QUERIES_WITH_EXPECTED_SQL[name][0],
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def plain_results(request, spark, data_dir):
    return _run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with override_hot_key_threshold(spark, 40), settings(
        spark, {"spark.sql.session.timeZone": "Europe/Kyiv"}
    ):
        return _run_selected_queries(request, spark, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_sql_on_input_tables(plain_results, data_dir, name):
    assert_matches_sql(
        plain_results[name].result(), data_dir, QUERIES_WITH_EXPECTED_SQL[name][1]
    )


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_sql_on_edge_cases_with_hot_key_splitting_and_non_utc_time_zone(
    odd_results, odd_dir, name
):
    assert_matches_sql(
        odd_results[name].result(), odd_dir, QUERIES_WITH_EXPECTED_SQL[name][1]
    )
