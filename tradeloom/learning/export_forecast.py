"""Forecast monthly exports per country.

The model is fitted on a log scale with a level per country. Trend and seasonality are pooled across countries, because
a few years of one country's data are too short and noisy to estimate either. Missing and revised reports cause large
monthly outliers, so levels are medians and deviations are clipped before pooling.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    max_by,
    month,
    row_number,
    sequence,
    transform,
)

from tradeloom.functions.dates import month_number
from tradeloom.schemas import MONEY_SUM
from tradeloom.storage.table import TableSpec
from tradeloom.storage.warehouse import Warehouse

SEASONAL_EFFECTS = TableSpec(
    "export_forecast/seasons", "month int, season double, growth double"
)
COUNTRY_LEVELS = TableSpec(
    "export_forecast/levels", f"country string, level double, baseline {MONEY_SUM}"
)
HOLDOUT_ERRORS = TableSpec(
    "export_forecast/errors",
    "months bigint, forecast_error double, baseline_error double",
)

# Minimum training months per country, and the number of most recent months used for its median level.
LEVEL_MONTHS = 12
_MAX_DEVIATION = 0.7


class ExportModel(NamedTuple):
    """The persisted components of a model whose forecasts start at ``cutoff``."""

    cutoff: dt.date
    seasons: DataFrame
    levels: DataFrame


def _log_scale_sql(expr: str) -> str:
    return f"log1p(greatest(double({expr}), 0))"


def _with_calendar_features(df: DataFrame, cutoff: dt.date) -> DataFrame:
    return df.withColumns(
        {
            "month": month("date"),
            "ahead": month_number("date") - month_number(lit(cutoff)),
        }
    )


def _with_seasonal_trend(df: DataFrame, seasonality_df: DataFrame) -> DataFrame:
    broadcast_df = broadcast(seasonality_df)  # At most 12 rows, one per calendar month.
    return df.join(broadcast_df, "month", "left").withColumn(
        "common", F.expr("coalesce(season + growth * ahead, 0)")
    )


def _fit_seasonality(history_df: DataFrame) -> DataFrame:
    deviation_sql = f"greatest(-{_MAX_DEVIATION}, least({_MAX_DEVIATION}, y - median(y) OVER (PARTITION BY country)))"
    # Decimal sums do not depend on row order, which makes the fit exactly reproducible.
    monthly_effects_df = (
        history_df.withColumn(
            "deviation", F.expr(f"CAST({deviation_sql} AS decimal(12, 9))")
        )
        .groupBy("month", "ahead")
        .agg(avg("deviation").alias("effect"))
    )
    window = Window.partitionBy("month").orderBy("ahead")
    slope = (col("effect") - lag("effect").over(window)) / (
        col("ahead") - lag("ahead").over(window)
    )
    return (
        monthly_effects_df.withColumn("slope", slope)
        .groupBy("month")
        .agg(*(avg(column).alias(column) for column in ("effect", "ahead", "slope")))
        .selectExpr(
            "double(coalesce(avg(slope), 0)) AS growth",
            "collect_list(struct(month, effect, ahead)) AS months",
        )
        .selectExpr("growth", "inline(months)")
        .selectExpr("month", "effect - growth * ahead AS season", "growth")
    )


def train(balance_df: DataFrame, cutoff: dt.date, warehouse: Warehouse) -> ExportModel:
    """Fit the model on the months before ``cutoff`` and save it to ``warehouse``."""
    training_df = balance_df.filter(col("date") < cutoff)
    history_df = _with_calendar_features(training_df, cutoff).withColumn(
        "y", F.expr(_log_scale_sql("exports"))
    )
    seasonality_df = warehouse.publish(SEASONAL_EFFECTS, _fit_seasonality(history_df))
    levels_df = (
        _with_seasonal_trend(history_df, seasonality_df)
        .withColumn(
            "age",
            row_number().over(Window.partitionBy("country").orderBy(desc("date"))),
        )
        .filter(f"age <= {LEVEL_MONTHS}")
        .groupBy("country")
        .agg(
            count("*").alias("months"),
            F.expr("median(y - common) AS level"),
            max_by("exports", "date").alias("baseline"),
        )
        .filter(f"months = {LEVEL_MONTHS}")
    )
    return ExportModel(
        cutoff, seasonality_df, warehouse.publish(COUNTRY_LEVELS, levels_df)
    )


def forecast(model: ExportModel, balance_df: DataFrame, months: int = 6) -> DataFrame:
    """Forecast ``months`` months ahead, with ``actual`` exports where known and a naive last-value ``baseline``."""
    dates = transform(
        sequence(lit(0), lit(months - 1)),
        lambda step: add_months(lit(model.cutoff), step),
    )
    horizon_df = _with_calendar_features(
        model.levels.withColumn("date", explode(dates)), model.cutoff
    )
    return (
        _with_seasonal_trend(horizon_df, model.seasons)
        .withColumn("forecast", F.expr("greatest(expm1(level + common), 0)"))
        .join(
            balance_df.filter(col("date") >= model.cutoff), ["country", "date"], "left"
        )
        .selectExpr("country", "date", "forecast", "exports AS actual", "baseline")
    )


def compute_holdout_errors(forecasts_df: DataFrame) -> DataFrame:
    """Compute the mean absolute log error of the forecast and the baseline over months with actuals."""
    log_actual = _log_scale_sql("actual")
    errors = [
        f"avg(abs({_log_scale_sql(name)} - {log_actual})) AS {name}_error"
        for name in ("forecast", "baseline")
    ]
    return forecasts_df.filter("actual IS NOT NULL").selectExpr(
        "count(*) AS months", *errors
    )
