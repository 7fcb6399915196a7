"""Test that sketch estimates match the exact results within their stated error bounds."""

from __future__ import annotations

import pytest

from tests.support import run_sql, collect_tuples
from tradeloom.analytics import queries
from tradeloom.models.expected_sql import PRODUCT_LINE, TRADE_PRODUCT_MONTHLY


def _assert_rank_error(
    values: list[float], estimate: float, quantile: float, max_error: float
) -> None:
    assert estimate in values
    assert (
        sum(value < estimate for value in values)
        <= (quantile + max_error) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - max_error) * len(values) - 1
    )


def _index_by_key(rows: list[tuple]) -> dict[tuple, tuple]:
    values_by_key = {row[:2]: row[2:] for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_approx_flow_quantiles(spark, any_dir):
    sql = f"SELECT product_id, year, list(export_value_month) FROM ({TRADE_PRODUCT_MONTHLY}) GROUP BY ALL"
    exact = _index_by_key(collect_tuples(run_sql(any_dir, sql)))
    approx = _index_by_key(
        collect_tuples(queries.approx_flow_quantiles(spark, any_dir))
    )
    assert approx.keys() == exact.keys()
    for key, (count, *estimates) in approx.items():
        values = [float(value) for value in exact[key][0]]
        assert count == len(values) and estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            _assert_rank_error(values, estimate, quantile, 0.005)


def test_approx_distinct_trade_links(spark, any_dir):
    sql = f"""
        SELECT level, span, count(*), count(DISTINCT (group_label, product_name))
        FROM (SELECT *, unnest(['month', 'year', 'all']) AS level, unnest([period, year::TEXT, 'all']) AS span
              FROM trade_raw)
        WHERE {PRODUCT_LINE} GROUP BY ALL
    """
    exact = _index_by_key(collect_tuples(run_sql(any_dir, sql)))
    approx = _index_by_key(
        collect_tuples(queries.approx_distinct_trade_links(spark, any_dir))
    )
    assert approx == {
        key: (row_count, pytest.approx(link_count, rel=0.05, abs=2))
        for key, (row_count, link_count) in exact.items()
    }


def test_approx_runtime_percentiles(spark, any_dir):
    sql = """
        SELECT if(starts_with(source_name, 'dbt_'), 'model', 'loader') AS kind, etl_date,
               flatten(list(list(runtime_seconds)) OVER week)
        FROM etl_log WHERE isfinite(runtime_seconds) GROUP BY kind, etl_date
        WINDOW week AS (PARTITION BY kind ORDER BY etl_date RANGE INTERVAL 6 DAY PRECEDING)
    """
    exact = _index_by_key(collect_tuples(run_sql(any_dir, sql)))
    approx = _index_by_key(
        collect_tuples(queries.approx_runtime_percentiles(spark, any_dir))
    )
    assert approx.keys() == exact.keys()
    for key, (run_count, median, p95) in approx.items():
        (values,) = exact[key]
        assert run_count == len(values) and median <= p95
        _assert_rank_error(values, median, 0.5, 0.02)
        _assert_rank_error(values, p95, 0.95, 0.02)
