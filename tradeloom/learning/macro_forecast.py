"""Jointly forecast the macro panel with a first-order vector autoregression (VAR) on monthly differences.

Spark aggregates the panel to the means and cross-products of current and lagged differences, and the model is fitted
from those on the driver.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, array, avg, count, struct

from tradeloom.learning.regression import (
    centred_cross_products,
    build_cross_product_matrix,
)
from tradeloom.session import create_local_dataframe

# The policy rate is ordered first: it can affect the other variables within the same month, but not vice versa.
VARIABLES = ("policy_rate", "inflation", "usd_rate", "eur_rate", "exports", "imports")
_LOG_SCALED_VARIABLES = ("usd_rate", "eur_rate", "exports", "imports")

_FORECAST_PATH_SCHEMA = "indicator string, horizon int, origin date, centre double, spread double, response double"
_MIN_OBSERVATIONS = 6


def _compute_lagged_differences(levels_df: DataFrame) -> DataFrame:
    """Return each month's ``levels``, first differences (``now_*``) and lagged differences (``before_*``).

    Months missing either of the two preceding months are dropped.
    """

    def build_lag_sql(variable: str, lag: int) -> str:
        return f"max({variable}) FILTER (WHERE lag = {lag})"

    diffs = (
        F.expr(
            f"{build_lag_sql(variable, lag)} - {build_lag_sql(variable, lag + 1)} AS {prefix}_{variable}"
        )
        for lag, prefix in enumerate(("now", "before"))
        for variable in VARIABLES
    )
    levels = array(
        *(F.expr(build_lag_sql(variable, 0)) for variable in VARIABLES)
    ).alias("levels")
    lagged_df = levels_df.selectExpr("*", "explode(array(0, 1, 2)) AS lag")
    return (
        lagged_df.groupBy(add_months("date", "lag").alias("date"))
        .agg(levels, *diffs)
        .dropna()
    )


def _fit_var_model(
    cross_products: np.ndarray, num_obs: int, shrinkage: float
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the transition matrix, shrunk towards a random walk with drift, and the residual covariance."""
    k = len(VARIABLES)
    xtx = cross_products[:k, :k]
    xty = cross_products[:k, k:]
    yty = cross_products[k:, k:]
    weights = np.linalg.pinv(xtx + shrinkage * np.diag(np.diag(xtx))) @ xty
    residual_products = (
        yty - weights.T @ xty - xty.T @ weights + weights.T @ xtx @ weights
    )
    return weights.T, residual_products / (num_obs - 1)


def forecast_panel(
    panel_df: DataFrame, months: int = 6, coverage: float = 0.9, shrinkage: float = 1.0
) -> DataFrame:
    """Forecast every indicator for ``months`` months after the latest three consecutive complete months.

    ``lower`` and ``upper`` bound the ``coverage`` prediction interval, given the fitted model. ``rate_response`` is
    the impulse response to an unexpected one-point rise in the policy rate in the first month; it is null if the
    rate never varied. Raises :class:`ValueError` if the panel is too short to fit.
    """
    scaled_exprs = (
        f"ln({name}) AS {name}" if name in _LOG_SCALED_VARIABLES else name
        for name in VARIABLES
    )
    levels_df = panel_df.selectExpr("date", *scaled_exprs).dropna()
    diff_cols = [
        f"{prefix}_{variable}" for prefix in ("before", "now") for variable in VARIABLES
    ]
    diffs_df = _compute_lagged_differences(levels_df)
    moments = diffs_df.agg(
        count("*").alias("months"),
        array(*map(avg, diff_cols)).alias("means"),
        F.max(struct("date", "levels", array(*diff_cols[len(VARIABLES) :]))).alias(
            "last"
        ),
        *(
            value.alias(name)
            for name, value in centred_cross_products(diff_cols).items()
        ),
    ).first()
    if moments["months"] < _MIN_OBSERVATIONS:
        raise ValueError(
            f"only {moments['months']} complete months follow two others; a fit needs {_MIN_OBSERVATIONS}"
        )

    transition, shock_cov = _fit_var_model(
        build_cross_product_matrix(moments, diff_cols), moments["months"], shrinkage
    )
    lagged_mean, current_mean = np.split(np.array(moments["means"]), 2)
    origin, level, diff = moments["last"]
    paths = []
    variance = 0.0
    cumulative_irf = np.zeros_like(transition)
    for horizon in range(1, months + 1):
        diff = current_mean + transition @ (diff - lagged_mean)
        level = level + diff
        cumulative_irf = np.eye(len(VARIABLES)) + transition @ cumulative_irf
        variance = variance + np.diag(
            cumulative_irf @ shock_cov @ cumulative_irf.T
        ).clip(min=0)
        responses = (
            cumulative_irf @ shock_cov[0] / shock_cov[0, 0]
            if shock_cov[0, 0] > 0
            else [None] * len(VARIABLES)
        )
        margins = NormalDist().inv_cdf((1 + coverage) / 2) * np.sqrt(variance)
        paths += [
            (name, horizon, origin, *values)
            for name, *values in zip(VARIABLES, level, margins, responses)
        ]

    def unscale_sql(expr: str) -> str:
        return f"if(indicator IN {_LOG_SCALED_VARIABLES}, exp({expr}), {expr})"

    return create_local_dataframe(
        panel_df.sparkSession, paths, _FORECAST_PATH_SCHEMA
    ).selectExpr(
        "indicator",
        "add_months(origin, horizon) AS date",
        "horizon",
        f"{unscale_sql('centre')} AS forecast",
        f"{unscale_sql('centre - spread')} AS lower",
        f"{unscale_sql('centre + spread')} AS upper",
        f"{unscale_sql('centre + response')} - {unscale_sql('centre')} AS rate_response",
    )
