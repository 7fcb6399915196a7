"""Validate the statistical models against brute-force references and holdout data."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests import samples
from tests.brute_force import min_kmeans_cost
from tests.support import assert_rows, day, run_sql, settings, collect_tuples
from tradeloom.analytics.expected_sql import (
    BENCHMARK_RATES,
    COUNTRY_MONTHLY_BALANCE,
    MACRO_PANEL,
    YEARLY_FLOWS,
)
from tradeloom.analytics.queries import country_monthly_balance, macro_panel
from tradeloom.functions.expected_sql import (
    product_code_sql,
    normalize_label_sql,
    trim_sql,
)
from tradeloom.learning import export_forecast, labels, queries, regression
from tradeloom.learning.baskets import build_export_baskets
from tradeloom.learning.macro_forecast import VARIABLES, forecast_panel
from tradeloom.learning.segments import segment_markets
from tradeloom.learning.similarity import find_nearest_markets
from tradeloom.models.expected_sql import PRODUCT_SUBGROUPS
from tradeloom.session import create_local_dataframe, materialize

CUTOFF = day("2025-07-01")
PANEL_SCHEMA = ", ".join(["date date", *(f"{name} double" for name in VARIABLES)])
YEARLY_FLOWS_SCHEMA = "country string, product_id string, exports decimal(38,6)"


def _month_start(month_offset: int) -> dt.date:
    return dt.date(2023 + month_offset // 12, month_offset % 12 + 1, 1)


def test_elasticities_match_least_squares(spark, any_dir):
    sql = f"""
        SELECT country, 1.0::DOUBLE AS one, ln(usd_rate) AS rate, date_diff('month', DATE '2023-01-01', date) AS t,
               ln(exports) AS y
        FROM ({COUNTRY_MONTHLY_BALANCE}) JOIN ({BENCHMARK_RATES}) USING (date) WHERE exports > 0 AND usd_rate > 0
    """
    expected = []
    for country, points in run_sql(any_dir, sql).to_pandas().groupby("country"):
        if len(points) >= 12:
            coefficients, (rss,), _, _ = np.linalg.lstsq(
                points[["one", "rate", "t"]], points.y
            )
            expected.append(
                (
                    country,
                    len(points),
                    *coefficients,
                    1 - rss / (len(points) * points.y.var(ddof=0)),
                )
            )
    assert_rows(
        queries.fit_country_fx_elasticity(spark, any_dir), expected, tolerance=1e-7
    )


def test_import_model_matches_least_squares_with_country_dummies(spark, any_dir):
    sql = f"""
        SELECT country, ln(usd_rate) AS ln_usd_rate, inflation, policy_rate, ln(own.imports) AS y
        FROM ({COUNTRY_MONTHLY_BALANCE}) AS own JOIN ({MACRO_PANEL}) USING (date) WHERE own.imports > 0
    """
    points = run_sql(any_dir, sql).to_pandas().dropna()
    design_matrix = np.hstack(
        [
            points[list(regression.IMPORT_TERMS)],
            pd.get_dummies(points.country, dtype=float),
        ]
    )
    coefficients = zip(
        regression.IMPORT_TERMS, np.linalg.lstsq(design_matrix, points.y)[0]
    )
    expected = [
        (term, value, len(points), points.country.nunique())
        for term, value in coefficients
    ]
    assert_rows(
        queries.fit_macro_import_model(spark, any_dir), expected, tolerance=1e-7
    )


def test_rank_deficient_fits_return_null(spark):
    balance_rows = [
        ("A", _month_start(n), Decimal(7), Decimal(n + 1)) for n in range(12)
    ]
    balance_df = create_local_dataframe(
        spark,
        balance_rows,
        "country string, date date, exports decimal(38,6), imports decimal(38,6)",
    )

    def make_indicators(rate_fn):
        rows = [
            (_month_start(n), _month_start(n), rate_fn(n), 100.0 + n % 3, 0.1)
            for n in range(12)
        ]
        schema = "month_date date, date date, usd_rate double, inflation double, policy_rate double"
        return create_local_dataframe(spark, rows, schema)

    for rate_fn in (lambda n: 40.1, lambda n: math.exp(n / 10)):
        assert_rows(
            regression.fit_export_elasticities(
                balance_df, make_indicators(rate_fn).drop("date")
            ),
            [("A", 12, *[None] * 4)],
        )
    varying_rate_df = make_indicators(lambda n: 40.0 + n % 2)
    assert_rows(
        regression.fit_export_elasticities(balance_df, varying_rate_df.drop("date")),
        [("A", 12, math.log(7), 0.0, 0.0, None)],
    )
    model = regression.fit_import_model(balance_df, varying_rate_df)
    assert_rows(
        model.coefficients, [(term, None, 12, 1) for term in regression.IMPORT_TERMS]
    )
    assert_rows(model.constants, [("A", None)])


def test_export_forecast_beats_naive_baseline_on_holdout(spark, data_dir):
    forecasts_df = queries.forecast_country_exports(spark, data_dir)
    baseline_sql = f"""
        WITH months AS ({COUNTRY_MONTHLY_BALANCE}), trained AS (
            SELECT country, arg_max(exports, date) AS baseline, make_date(2025, unnest(range(7, 13)), 1) AS month
            FROM months WHERE date < '{CUTOFF}' GROUP BY country HAVING count(*) >= 12
        )
        SELECT trained.country, month, exports, baseline
        FROM trained LEFT JOIN months ON months.country = trained.country AND date = month
    """
    assert_rows(
        forecasts_df.drop("forecast"), collect_tuples(run_sql(data_dir, baseline_sql))
    )
    values = (
        forecasts_df.toArrow()
        .to_pandas()[["forecast", "actual", "baseline"]]
        .astype(float)
    )
    assert np.isfinite(values.forecast).all() and (values.forecast >= 0).all()
    log_values = np.log1p(values.dropna().clip(lower=0))
    errors = [
        (log_values[column] - log_values.actual).abs().mean()
        for column in ("forecast", "baseline")
    ]
    assert errors[0] < 0.9 * errors[1]
    assert_rows(
        export_forecast.compute_holdout_errors(forecasts_df),
        [(len(log_values), *errors)],
    )


def test_forecasts_are_independent_of_holdout_data_and_partitioning(
    spark, odd_dir, warehouse
):
    def train_and_forecast(balance_df):
        model = export_forecast.train(balance_df, CUTOFF, warehouse)
        return sorted(
            collect_tuples(
                export_forecast.forecast(model, balance_df).select(
                    "country", "date", "forecast"
                )
            )
        )

    balance_df = materialize(country_monthly_balance(spark, odd_dir))
    assert train_and_forecast(balance_df) == train_and_forecast(
        balance_df.where(col("date") < CUTOFF).repartition(5)
    )


def _build_basket_matrix(data_dir: str) -> pd.DataFrame:
    sql = f"""
        SELECT country, product_id, sum(exports)::DOUBLE AS value FROM ({YEARLY_FLOWS}) GROUP BY ALL HAVING value > 0
    """
    return (
        run_sql(data_dir, sql)
        .to_pandas()
        .pivot(index="country", columns="product_id", values="value")
        .fillna(0)
    )


def test_clusters_are_near_optimal_and_deterministic(spark, any_dir):
    matrix = _build_basket_matrix(any_dir)
    members = queries.cluster_country_baskets(spark, any_dir).toArrow()
    result = (
        members.to_pandas()
        .set_index("country", verify_integrity=True)
        .loc[matrix.index]
    )
    assert len(members) == len(matrix) and set(result.segment) <= set(range(8))
    assert (result.products == (matrix > 0).sum(axis=1)).all()

    shares = matrix.div(matrix.sum(axis=1), axis=0)
    points = shares.to_numpy()
    centroids = shares.groupby(result.segment).mean()
    assert np.allclose(
        result.distance,
        ((points - centroids.loc[result.segment].to_numpy()) ** 2).sum(axis=1),
        atol=1e-9,
    )
    min_distances = (
        ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    assert (result.distance <= min_distances + 1e-9).mean() >= 0.95
    assert result.distance.sum() - min_kmeans_cost(points, 8) <= 0.1 * min_kmeans_cost(
        points, 1, starts=1
    )

    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_rows(
            queries.cluster_country_baskets(spark, any_dir), collect_tuples(members)
        )


@pytest.mark.parametrize("countries", [0, 1, 2])
def test_handles_zero_one_or_two_identical_baskets(spark, countries):
    baskets = build_export_baskets(
        create_local_dataframe(
            spark,
            [(f"c{n}", "01", Decimal(n + 1)) for n in range(countries)],
            YEARLY_FLOWS_SCHEMA,
        )
    )
    assert_rows(
        segment_markets(baskets).members,
        [(f"c{n}", 1, 0, 0.0) for n in range(countries)],
    )
    assert_rows(
        find_nearest_markets(baskets),
        [("c0", "c1", 1.0), ("c1", "c0", 1.0)] if countries == 2 else [],
    )


def _assert_neighbour_recall(matches_df, matrix: pd.DataFrame) -> None:
    result = (
        matches_df.toArrow().to_pandas().set_index("country", verify_integrity=True)
    )
    assert sorted(result.index) == sorted(matrix.index)
    result = result.loc[matrix.index]
    unit_vectors = matrix.to_numpy() / np.linalg.norm(matrix, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)
    assert np.allclose(
        result.similarity,
        similarities[
            np.arange(len(result)), matrix.index.get_indexer(result.neighbour)
        ],
    )
    assert (similarities.max(axis=1) - result.similarity <= 0.02).mean() >= 0.9


def test_similar_countries_recall_against_brute_force(spark, data_root, odd_dir):
    for input_dir in (odd_dir, str(data_root / "sf0.1")):
        _assert_neighbour_recall(
            queries.approx_similar_countries(spark, input_dir),
            _build_basket_matrix(input_dir),
        )


def test_neighbour_search_expands_to_maintain_recall_on_large_input(spark):
    rng = np.random.default_rng(0)
    rows = [
        (f"c{country}", f"{product:02}", Decimal(1 + int(100 * rng.lognormal())))
        for country in range(4_000)
        for product in rng.choice(60, rng.integers(1, 12), replace=False)
    ]
    matrix = (
        pd.DataFrame(rows).pivot(index=0, columns=1, values=2).astype(float).fillna(0)
    )
    _assert_neighbour_recall(
        find_nearest_markets(
            build_export_baskets(
                create_local_dataframe(spark, rows, YEARLY_FLOWS_SCHEMA)
            ),
            block=8,
        ),
        matrix,
    )


def test_neighbour_search_maintains_recall_on_dense_and_duplicate_baskets(spark):
    matrix = np.random.default_rng(1).integers(1, 100, (6_000, 30))
    matrix[:2_000] = matrix[0]
    baskets = pd.DataFrame(
        matrix, [f"c{n}" for n in range(6_000)], [f"{n:02}" for n in range(30)]
    )
    yearly_df = spark.createDataFrame(
        pa.Table.from_pandas(baskets.stack().reset_index(name="exports"))
    )
    matches_df = find_nearest_markets(
        build_export_baskets(yearly_df.toDF("country", "product_id", "exports")),
        block=8,
        shard_rows=1_000,
    )
    _assert_neighbour_recall(matches_df, baskets)


def test_classifier_does_not_truncate_large_ngram_vocabulary(spark, warehouse):
    letters = np.random.default_rng(2).choice(
        list("бвгджзклмнпрстфхцчшщ"), (10_000, 26)
    )
    products = [
        (f"{n % 90 + 10} {''.join(row)}", str(n % 90 + 10))
        for n, row in enumerate(letters)
    ]
    subgroups_df = create_local_dataframe(
        spark, products, "subgroup string, product_id string"
    )
    labels.train_classifier(subgroups_df, warehouse)
    assert (
        warehouse.read(labels.NGRAM_COUNTS).select("piece").distinct().count() > 200_000
    )
    classified_df = labels.classify_labels(
        warehouse, subgroups_df.selectExpr("subgroup AS product_name")
    )
    assert_rows(
        labels.compute_code_agreement(warehouse, classified_df), [(10_000, 10_000, 1.0)]
    )


def test_classifier_predicts_product_code_from_label_text(spark, data_dir):
    classified_df = queries.classify_product_labels(spark, data_dir)
    label_text_expr = trim_sql(
        f"regexp_replace({normalize_label_sql('product_name')}, '[0-9]', '', 'g')"
    )
    labels_with_text_sql = f"SELECT DISTINCT product_name, {product_code_sql('product_name')} FROM trade_raw WHERE {label_text_expr} != ''"
    assert_rows(
        classified_df.select("product_name", "stated_id"),
        collect_tuples(run_sql(data_dir, labels_with_text_sql)),
    )

    result = classified_df.toArrow().to_pandas()
    known_ids = run_sql(data_dir, PRODUCT_SUBGROUPS)["product_id"].to_pylist()
    assert (
        result.predicted_id.isin(known_ids).all()
        and result.confidence.between(0, 1).all()
    )
    eval_set = result[
        result.product_name.str.match("[0-9]{2}") & result.stated_id.isin(known_ids)
    ]
    assert (eval_set.predicted_id == eval_set.stated_id).mean() >= 0.95


def test_saved_classifier_corrects_corrupted_codes(spark, warehouse):
    products = [
        ("01 живі коні", "01"),
        ("27 природний газ", "27"),
        ("99", "99"),
        (None, None),
    ]
    labels.train_classifier(
        create_local_dataframe(spark, products, "subgroup string, product_id string"),
        warehouse,
    )
    # The corrupted labels are synthetic test data.
    corrupted_labels = ["27 ЖИВI KОНI", "7 природнй газ", "27\xa0"]
    raw_df = samples.make_trade_raw(
        spark, [("2025-01", "A", label, 1, 1) for label in corrupted_labels]
    )
    classified_df = labels.classify_labels(warehouse, raw_df)
    assert_rows(
        classified_df.select("stated_id", "predicted_id"), [("27", "01"), ("07", "27")]
    )


def _simulate_panel(num_months: int) -> list[tuple]:
    """Simulate a macro panel where a 1-point policy rate increase lowers inflation by 0.5 points a month later."""
    shocks = np.random.default_rng(1).normal(size=(num_months, len(VARIABLES))) * [
        1,
        0.1,
        0.01,
        0.01,
        0.05,
        0.05,
    ]
    shocks[1:, 1] -= 0.5 * shocks[:-1, 0]
    shocks[:, 2] += 0.02
    return [
        (_month_start(n), *state[:2], *np.exp(state[2:]))
        for n, state in enumerate(shocks.cumsum(axis=0))
    ]


def test_macro_forecast_recovers_simulated_dynamics(spark):
    panel_rows = _simulate_panel(606)
    result = (
        forecast_panel(
            create_local_dataframe(spark, panel_rows[:600], PANEL_SCHEMA), shrinkage=0
        )
        .toArrow()
        .to_pandas()
    )
    forecast_paths = result.set_index(["indicator", "horizon"])
    assert forecast_paths.rate_response["policy_rate", 1] == pytest.approx(1)
    assert forecast_paths.rate_response["inflation"].tolist() == pytest.approx(
        [0] + [-0.5] * 5, abs=0.06
    )
    assert forecast_paths.forecast["usd_rate", 6] / panel_rows[599][3] == pytest.approx(
        math.exp(0.12), rel=0.01
    )

    holdout = {
        (name, date): value
        for date, *values in panel_rows[600:]
        for name, value in zip(VARIABLES, values)
    }
    actuals = pd.Series([holdout[key] for key in zip(result.indicator, result.date)])
    assert (
        len(result) == 36 and actuals.between(result.lower, result.upper).mean() >= 0.75
    )
    with pytest.raises(ValueError, match="a fit needs 6"):
        forecast_panel(create_local_dataframe(spark, panel_rows[:5], PANEL_SCHEMA))


def test_macro_forecast_ignores_isolated_month_after_gap(spark):
    panel_rows = _simulate_panel(44)
    expected_df = forecast_panel(
        create_local_dataframe(spark, panel_rows[:40], PANEL_SCHEMA)
    )
    assert_rows(
        forecast_panel(
            create_local_dataframe(
                spark, panel_rows[:40] + panel_rows[43:], PANEL_SCHEMA
            )
        ),
        collect_tuples(expected_df),
    )


def test_macro_forecast_intervals_cover_holdout_actuals(spark, data_dir):
    panel_df = materialize(
        macro_panel(spark, data_dir).selectExpr(
            "date", *(f"double({name})" for name in VARIABLES)
        )
    )
    actuals_df = panel_df.unpivot(
        "date", list(VARIABLES), "indicator", "actual"
    ).dropna()
    forecasts_df = forecast_panel(panel_df.where(col("date") < CUTOFF))
    result = forecasts_df.join(actuals_df, ["indicator", "date"]).toArrow().to_pandas()
    assert (
        len(result) >= 30
        and result.actual.between(result.lower, result.upper).mean() >= 0.75
    )


def test_macro_forecast_intervals_widen_with_horizon(spark, any_dir):
    result = (
        queries.forecast_macro_indicators(spark, any_dir)
        .toArrow()
        .to_pandas()
        .sort_values("horizon")
    )
    assert (
        len(result) == 36 and result.forecast.between(result.lower, result.upper).all()
    )
    assert (
        (result.upper - result.lower)
        .groupby(result.indicator)
        .agg(lambda width: width.iloc[-1] > width.iloc[0])
        .all()
    )
