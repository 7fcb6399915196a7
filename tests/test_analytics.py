"""Tests for the exact analytics queries, using small synthetic inputs and hand-calculated results."""

from __future__ import annotations

import math
import statistics

import pytest

from tests import samples
from tests.support import assert_rows, day, parse_utc_timestamp
from tradeloom import schemas
from tradeloom.analytics import queries
from tradeloom.session import create_local_dataframe
from tradeloom.vocabulary import MONTH_NAMES

DECEMBER, JANUARY, FEBRUARY, MARCH = map(
    day, ("2024-12-01", "2025-01-01", "2025-02-01", "2025-03-01")
)
YEAR_AGO = day("2024-01-01")

# Year-to-date totals. In 2025, country A has monthly exports of 10, 20, 30 and imports of 20, 10, 0.
TRADE_LINES = [
    ("2024-01", "A", None, 5, 0),
    ("2025-01", "A", None, 10, 20),
    ("2025-02", "A", None, 30, 30),
    ("2025-03", "A", None, 60, 30),
    ("2025-01", "B", None, 0, 10),
    ("2025-01", " ВСЬОГО:", None, 999, 999),
    ("2024-01", "A", "01 коні", 1, 0),
    ("2024-01", "A", "02 риба", 1, 0),
    ("2024-01", "B", "01 коні", 1, 0),
    ("2024-01", "B", "02 риба", 1, 0),
    ("2024-01", "C", "01 коні", 4, 0),
    ("2025-01", "A", "01 коні", 10, 3),
    ("2025-02", "A", "01 коні", 30, 5),
    ("2025-03", "A", "01 коні", 60, 6),
    ("2025-03", "A", "02 риба", 10, 0),
    ("2025-03", "B", "01 коні", 20, 0),
    ("2025-03", "B", "02 риба", 10, 0),
]
RATES = [
    *(
        ("USD", f"2025-0{month}-10", rate)
        for month, rate in ((1, 40.0), (2, 41.0), (3, 42.0))
    ),
    ("EUR", "2025-02-01", 50.0),
    *(
        ("XXX", f"2025-02-0{day_of_month}", rate)
        for day_of_month, rate in (
            (1, 9.0),
            (1, 11.0),
            (2, 100.0),
            (4, 10.0),
            (5, -1.0),
        )
    ),
]
INFLATION_HTML = samples.make_html_table(
    ["рік", *MONTH_NAMES], ["2024", *["100"] * 11, "200"], ["2025", "100", "125"]
)
POLICY_RATE_HTML = samples.make_html_table(
    ["період", "ставка", "зміна"],
    ["з 01.01.2025", "10", ""],
    ["з 15.02.2025", "20", ""],
)

# (day of October, hour, status, records loaded, runtime in seconds)
ETL_RUNS = [
    (1, 1, "success", 100, 1.0),
    (1, 2, "ERROR", None, 3.0),
    (1, 3, "error", 0, None),
    (1, 4, "SUCCESS", 0, 2.0),
    (4, 1, "SUCCESS", 100, 9.0),
    (6, 1, "ERROR", 0, 1.0),
    (6, 2, "warning", 5, math.inf),
]


def _make_timestamp(day_of_month: int, hour: int):
    return parse_utc_timestamp(f"2025-10-0{day_of_month}T0{hour}:00")


def _write_input_tables(spark, input_dir, trade_records) -> str:
    log_rows = [
        (
            _make_timestamp(d, h).date(),
            "load",
            row_count,
            status,
            "",
            seconds,
            _make_timestamp(d, h),
        )
        for d, h, status, row_count, seconds in ETL_RUNS
    ]
    tables = {
        "trade_raw": samples.make_trade_raw(spark, trade_records),
        "fx_daily": create_local_dataframe(
            spark,
            [(code, "n", rate, day(date)) for code, date, rate in RATES],
            schemas.FX_DAILY,
        ),
        "source_pages": samples.make_page_fetches(
            spark, "inflation", INFLATION_HTML
        ).union(samples.make_page_fetches(spark, "policy", POLICY_RATE_HTML)),
        "etl_log": create_local_dataframe(spark, log_rows, schemas.ETL_LOG),
        "country": create_local_dataframe(
            spark, [(7, "AA", "AAA", None, None, "Aland", "A")], schemas.COUNTRY
        ),
        "country_alias": create_local_dataframe(
            spark, [(1, 7, "A", None)], schemas.COUNTRY_ALIAS
        ),
        "product_dict_raw": create_local_dataframe(
            spark, [("01 коні", "horses", "f", 2025, "I")], schemas.PRODUCT_DICT_RAW
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{input_dir}/{name}.parquet")
    return str(input_dir)


def test_seasonal_adjustment_attributes_july_spike_to_seasonality(spark, tmp_path):
    ytd_totals = [
        (f"2024-{month:02}", 10 * month + 12 * (month >= 7)) for month in range(1, 13)
    ] + [("2025-01", 10)]
    input_dir = _write_input_tables(
        spark,
        tmp_path,
        [(period, "A", "01 коні", total, 0) for period, total in ytd_totals],
    )
    summer_df = queries.seasonal_adjust_flows(spark, input_dir).filter(
        "period IN ('2024-07', '2024-08')"
    )
    assert_rows(
        summer_df,
        [
            ("01", "2024-07", 22, 11.0, 2.0, 11.0),
            ("01", "2024-08", 10, None, None, None),
        ],
    )


def test_pagerank_for_one_product_and_two_countries(spark, tmp_path):
    input_dir = _write_input_tables(
        spark,
        tmp_path,
        [("2025-01", "A", "01 коні", 2, 1), ("2025-01", "B", "01 коні", 1, None)],
    )

    def compute_product_score(iterations: int) -> float:
        """Return the product's PageRank from the closed form of p = 0.05 + 0.85 (1 - p), starting at p = 1/3."""
        return 18 / 37 + (1 / 3 - 18 / 37) * (-0.85) ** iterations

    expected_countries = [
        ("country", name, 1, 0.05 + 0.85 * share * compute_product_score(19))
        for name, share in (("A", 0.75), ("B", 0.25))
    ]
    assert_rows(
        queries.trade_network_rank(spark, input_dir),
        [("product", "01", 2, compute_product_score(20)), *expected_countries],
    )
