"""Test the models against hand-computed results, and their incremental updates against full builds."""

from __future__ import annotations

import itertools
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.support import (
    assert_rows,
    day,
    settings,
    override_hot_key_threshold,
    collect_tuples,
)
from tradeloom import schemas
from tradeloom.models import queries
from tradeloom.models.flows import country_flows
from tradeloom.models.marts import build_product_mart, build_summary_mart
from tradeloom.models.rates import compute_monthly_rates
from tradeloom.session import create_local_dataframe
from tradeloom.storage import warehouse as tables

FLOW_COLUMNS = ["period", "export_value_month", "import_value_month"]


@pytest.fixture
def lists(spark):
    aliases = [(1, 8, "ALPHA", "stale"), (2, 8, "Alpha", "stale")]
    countries = [(8, "NA", "ALP", None, None, "Alphaland", "ALPHA")]
    return create_local_dataframe(
        spark, aliases, schemas.COUNTRY_ALIAS
    ), create_local_dataframe(spark, countries, schemas.COUNTRY)


def _make_fx_daily(spark, *rates):
    return create_local_dataframe(
        spark,
        [(code, "name", rate, day(date)) for code, date, rate in rates],
        schemas.FX_DAILY,
    )


def _make_product_dictionary(spark, *entries):
    rows = [
        (label, english_label, "list.xlsx", year, group)
        for year, group, label, english_label in entries
    ]
    return create_local_dataframe(spark, rows, schemas.PRODUCT_DICT_RAW)


def test_flows_reset_yearly_and_roll_gaps_into_next_reported_month(spark):
    ytd_totals = [
        ("2024-12", 90, 9),
        ("2025-01", 10, 1),
        ("2025-04", 40, None),
        ("2025-05", 45, 7),
    ]
    raw_df = samples.make_trade_raw(
        spark, [(period, "A", None, *values) for period, *values in ytd_totals]
    )
    expected = [("2025-01", 10, 1), ("2025-04", 30, None), ("2025-05", 5, 7)]
    assert_rows(country_flows(raw_df, 2025).select(*FLOW_COLUMNS), expected)
    assert_rows(country_flows(raw_df).select(*FLOW_COLUMNS), [ytd_totals[0], *expected])


@pytest.mark.parametrize("slice_rows", [5, 1_000])
def test_recovers_monthly_flows_from_ytd_totals(spark, slice_rows):
    rng = random.Random(2)
    expected, ytd_totals = [], []
    for country, year in itertools.product("ABC", (2024, 2025)):
        running_total = Decimal(0)
        for month in sorted(rng.sample(range(1, 13), 9)):
            flow = Decimal(rng.randint(-(10**15), 10**21)).scaleb(-6)
            running_total += flow
            expected.append((country, f"{year}-{month:02}", flow, -flow))
            ytd_totals.append(
                (f"{year}-{month:02}", country, None, running_total, -running_total)
            )
    with override_hot_key_threshold(spark, slice_rows):
        assert_rows(
            country_flows(
                samples.make_trade_raw(spark, ytd_totals).repartition(7)
            ).select("country", *FLOW_COLUMNS),
            expected,
        )


def test_monthly_medians_and_ratios(spark):
    rates_by_month = {"01": [39, 40, 41, None], "02": [40, 41, 43, 50, float("nan")]}
    rates_by_month |= {"04": [21], "05": [0], "06": [5], "07": [None]}
    daily_df = _make_fx_daily(
        spark,
        *(
            ("USD", f"2025-{month}-09", rate)
            for month, rates in rates_by_month.items()
            for rate in rates
        ),
    )
    assert_rows(
        compute_monthly_rates(daily_df).selectExpr(
            "month(month_date)", "median_rate_to_uah", "median_rate_change_ratio"
        ),
        [
            (1, 40.0, None),
            (2, 42.0, 1.05),
            (4, 21.0, 0.5),
            (5, 0.0, 0.0),
            (6, 5.0, None),
            (7, None, None),
        ],
    )


def test_export_is_globally_sorted_in_filename_order(spark, data_dir, tmp_path):
    path = str(tmp_path / "export")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        row_count = queries.trade_summary_sorted_export(spark, data_dir, path).count()
    files = sorted(Path(path).glob("*.parquet"))
    assert len(files) > 1
    positions = [
        position
        for file in files
        for position in pq.read_table(file)["position"].to_pylist()
    ]
    assert positions == [*range(1, row_count + 1)]
