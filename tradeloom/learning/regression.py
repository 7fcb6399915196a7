"""Least-squares regressions of trade on the macro indicators.

Spark aggregates the centred sums of squares and cross products. Only the normal equations, whose size is the number of
terms, are solved on the driver.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, ln

from tradeloom.analytics.macro import join_monthly
from tradeloom.session import create_local_dataframe, materialize_with_metrics
from tradeloom.storage.table import TableSpec

IMPORT_COEFFICIENTS = TableSpec(
    "import_model/coefficients",
    "term string, coefficient double, observations bigint, countries bigint",
)
IMPORT_INTERCEPTS = TableSpec(
    "import_model/constants", "country string, constant double"
)

IMPORT_TERMS = ("ln_usd_rate", "inflation", "policy_rate")

# Terms are treated as collinear when they explain all but this fraction of one another's variance.
_COLLINEARITY_TOLERANCE = 1e-10


def centred_cross_products(columns: Sequence[str]) -> dict[str, Column]:
    """Build an aggregate named ``a_x_b`` for each pair of columns: the sum of their mean-centred cross products.

    A constant column yields exactly 0 instead of rounding noise, so that singular fits can be detected.
    """
    return {
        f"{a}_x_{b}": F.expr(
            f"if(min({a}) < max({a}) AND min({b}) < max({b}), regr_sxy({a}, {b}), 0)"
        )
        for a, b in itertools.combinations_with_replacement(columns, 2)
    }


def build_cross_product_matrix(
    sums: Row | dict[str, float], columns: Sequence[str]
) -> np.ndarray:
    """Arrange the results of :func:`centred_cross_products` in a symmetric matrix."""
    matrix = np.zeros((len(columns), len(columns)))
    for (i, a), (j, b) in itertools.combinations_with_replacement(
        enumerate(columns), 2
    ):
        matrix[i, j] = matrix[j, i] = sums[f"{a}_x_{b}"] or 0.0
    return matrix


def _solve_least_squares(cross_products: np.ndarray) -> list[float | None]:
    """Regress the matrix's last column on the others. All coefficients are None if there is no unique solution."""
    xtx = cross_products[:-1, :-1]
    xty = cross_products[:-1, -1]
    scale = np.sqrt(np.diag(xtx))
    if (
        not scale.all()
        or np.linalg.eigvalsh(xtx / np.outer(scale, scale))[0] < _COLLINEARITY_TOLERANCE
    ):
        return [None] * len(scale)
    return np.linalg.solve(xtx, xty).tolist()


def fit_export_elasticities(
    balance_df: DataFrame,
    usd_rates_df: DataFrame,
    origin: dt.date = dt.date(2023, 1, 1),
    min_months: int = 12,
) -> DataFrame:
    """Fit ``ln(exports) = intercept + elasticity * ln(usd_rate) + monthly_trend * t`` for each country.

    ``usd_rates_df`` has one ``usd_rate`` per ``month_date``, and ``t`` is the number of months since ``origin``. With
    two terms there is a closed-form solution, so all countries are fitted in a single aggregation.
    """
    observations_df = join_monthly(
        balance_df.filter("exports > 0"), usd_rates_df, "inner"
    ).selectExpr(
        "country",
        "ln(usd_rate) AS r",
        f"double((year(date) - {origin.year}) * 12 + month(date) - {origin.month}) AS t",
        "ln(exports) AS y",
    )
    stats_df = observations_df.groupBy("country").agg(
        count("*").alias("months"),
        *(avg(column).alias(f"mean_{column}") for column in "rty"),
        *(expr.alias(name) for name, expr in centred_cross_products("rty").items()),
    )
    determinant = "r_x_r * t_x_t - r_x_t * r_x_t"
    return (
        stats_df.filter(f"months >= {min_months}")
        .selectExpr(
            "*",
            f"if({determinant} > {_COLLINEARITY_TOLERANCE} * r_x_r * t_x_t, {determinant}, NULL) AS determinant",
        )
        .selectExpr(
            "*",
            "(r_x_y * t_x_t - t_x_y * r_x_t) / determinant AS elasticity",
            "(t_x_y * r_x_r - r_x_y * r_x_t) / determinant AS monthly_trend",
        )
        .selectExpr(
            "country",
            "months",
            "mean_y - elasticity * mean_r - monthly_trend * mean_t AS intercept",
            "elasticity",
            "monthly_trend",
            "try_divide(elasticity * r_x_y + monthly_trend * t_x_y, y_x_y) AS r_squared",
        )
    )


class ImportModel(NamedTuple):
    """The shared coefficients and the per-country intercepts."""

    coefficients: DataFrame
    constants: DataFrame


def fit_import_model(balance_df: DataFrame, panel_df: DataFrame) -> ImportModel:
    """Regress ``ln(imports)`` on the log USD rate, inflation and the policy rate, with country fixed effects.

    Centring within each country eliminates the intercepts, so the fit has three unknowns regardless of the number of
    countries.
    """
    columns = [*IMPORT_TERMS, "ln_imports"]
    macro_df = panel_df.selectExpr(
        "date AS month_date", "ln(usd_rate) AS ln_usd_rate", "inflation", "policy_rate"
    )
    observations_df = join_monthly(
        balance_df.filter("imports > 0"), macro_df.dropna(), "inner"
    )
    observations_df = observations_df.withColumn("ln_imports", ln("imports"))
    cross_products = centred_cross_products(columns)
    country_stats_df, totals = materialize_with_metrics(
        observations_df.groupBy("country").agg(
            count("*").alias("months"),
            *(avg(column).alias(column) for column in columns),
            *(expr.alias(name) for name, expr in cross_products.items()),
        ),
        countries=count("*"),
        observations=F.sum("months"),
        **{name: F.sum(name) for name in cross_products},
    )
    coefficients = dict(
        zip(
            IMPORT_TERMS,
            _solve_least_squares(build_cross_product_matrix(totals, columns)),
        )
    )
    rows = [
        (term, value, totals["observations"] or 0, totals["countries"])
        for term, value in coefficients.items()
    ]
    linear_predictor = sum(col(term) * value for term, value in coefficients.items())
    return ImportModel(
        create_local_dataframe(
            balance_df.sparkSession, rows, IMPORT_COEFFICIENTS.schema
        ),
        country_stats_df.select(
            "country", (col("ln_imports") - linear_predictor).alias("constant")
        ),
    )
