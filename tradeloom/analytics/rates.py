"""Daily exchange rates: gap filling, cross rates, spikes, volatility and smoothing.

All start from one quote per currency and day, so series length is bounded by the date range, not the input row count.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    lag,
    lit,
    ln,
    max_by,
    min_by,
    sort_array,
    stddev_samp,
    struct,
    trunc,
    unix_date,
    when,
)

from tradeloom.functions.numbers import is_finite
from tradeloom.operators.asof import fill_calendar, join_asof
from tradeloom.operators.medians import compute_exact_medians
from tradeloom.vocabulary import DOLLAR, EURO


def filter_valid_rates(fx_daily_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null currency code and a positive, finite rate."""
    return fx_daily_df.filter("currency_code IS NOT NULL AND rate > 0").filter(
        is_finite("rate")
    )


def compute_daily_quotes(fx_daily_df: DataFrame) -> DataFrame:
    """Average the valid rates per currency and day."""
    return (
        filter_valid_rates(fx_daily_df)
        .groupBy("currency_code", "date")
        .agg(avg("rate").alias("rate"))
    )


def compute_benchmark_rates(
    fx_daily_df: DataFrame, currencies: Mapping[str, str]
) -> DataFrame:
    """Compute exact median rates per ``month_date``. ``currencies`` maps output column names to currency codes."""
    rates_df = (
        filter_valid_rates(fx_daily_df)
        .filter(col("currency_code").isin(*currencies.values()))
        .select(
            trunc("date", "month").alias("month_date"),
            *(
                when(col("currency_code") == code, col("rate")).alias(name)
                for name, code in currencies.items()
            ),
        )
    )
    return compute_exact_medians(rates_df, ["month_date"], list(currencies))


def forward_fill_rates(quotes_df: DataFrame) -> DataFrame:
    """Forward-fill each currency's daily rate between its first and last quotes, adding the quote's age in days."""
    filled_df = fill_calendar(
        quotes_df.withColumnRenamed("date", "quote_date"),
        ["currency_code"],
        "quote_date",
    )
    return filled_df.selectExpr(
        "currency_code",
        "date",
        "rate",
        "quote_date",
        "datediff(date, quote_date) AS age_days",
    )


def compute_cross_rates(fx_daily_df: DataFrame) -> DataFrame:
    """Convert each quote to USD and EUR using the latest USD and EUR quotes on or before its date."""
    base_currencies = [DOLLAR, EURO]
    base_dates_df = (
        fx_daily_df.select("date")
        .distinct()
        .withColumn("currency_code", explode(lit(base_currencies)))
    )
    base_quotes_df = compute_daily_quotes(
        fx_daily_df.filter(col("currency_code").isin(base_currencies))
    )
    asof_rates_df = join_asof(base_dates_df, base_quotes_df, ["currency_code"], "date")
    pivoted_df = (
        asof_rates_df.groupBy("date")
        .pivot("currency_code", base_currencies)
        .max("rate")
    )
    return (
        compute_daily_quotes(fx_daily_df)
        .join(broadcast(pivoted_df), "date")
        .selectExpr(
            "currency_code",
            "date",
            "rate",
            f"rate / {DOLLAR} AS in_usd",
            f"rate / {EURO} AS in_eur",
        )
    )


def detect_rate_spikes(
    quotes_df: DataFrame, days: int = 7, factor: float = 2.0, min_neighbours: int = 3
) -> DataFrame:
    """Return quotes more than ``factor`` times above or below the rolling median over +/- ``days`` days."""
    rolling_window = (
        Window.partitionBy("currency_code")
        .orderBy(unix_date("date"))
        .rangeBetween(-days, days)
    )
    return (
        quotes_df.withColumn(
            "nearby", sort_array(collect_list("rate").over(rolling_window))
        )
        .selectExpr(
            "currency_code",
            "date",
            "rate",
            "(nearby[(size(nearby) - 1) DIV 2] + nearby[size(nearby) DIV 2]) / 2 AS local_median",
            "bigint(size(nearby)) AS neighbours",
        )
        .filter(
            f"neighbours >= {min_neighbours} AND (rate > local_median * {factor} OR rate < local_median / {factor})"
        )
        .withColumn("ratio", expr("rate / local_median"))
    )


def compute_monthly_volatility(quotes_df: DataFrame) -> DataFrame:
    """Compute each currency's monthly open, close, low and high rates and the standard deviation of its log returns."""
    prev_rate = lag("rate").over(Window.partitionBy("currency_code").orderBy("date"))
    return (
        quotes_df.withColumn("log_return", ln(col("rate") / prev_rate))
        .groupBy("currency_code", trunc("date", "month").alias("month_date"))
        .agg(
            count("*").alias("quotes"),
            min_by("rate", "date").alias("open_rate"),
            max_by("rate", "date").alias("close_rate"),
            F.min("rate").alias("low_rate"),
            F.max("rate").alias("high_rate"),
            stddev_samp("log_return").alias("volatility"),
        )
    )


def compute_smoothed_trend(
    quotes_df: DataFrame, alpha: float = 0.2, max_deviation: float = 0.1
) -> DataFrame:
    """Apply exponential smoothing, clipping each quote to a relative ``max_deviation`` from the previous level.

    The recurrence is non-linear, so window functions cannot express it. Each currency's series is collected into an
    array bounded by the date range, and each step is vectorized across all series in an Arrow batch.
    """

    def smooth(series: pa.Array) -> pa.Array:
        levels = series.flatten().to_numpy().copy()
        lengths = series.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        for step in range(1, lengths.max(initial=0)):
            indices = offsets[lengths > step] + step
            prev_levels = levels[indices - 1]
            clipped = levels[indices].clip(
                (1 - max_deviation) * prev_levels, (1 + max_deviation) * prev_levels
            )
            levels[indices] = alpha * clipped + (1 - alpha) * prev_levels
        return pa.ListArray.from_arrays(np.append(offsets, len(levels)), levels)

    return (
        quotes_df.groupBy("currency_code")
        .agg(sort_array(collect_list(struct("date", "rate"))).alias("series"))
        .withColumn("smoothed", arrow_udf(smooth, "array<double>")("series.rate"))
        .selectExpr(
            "currency_code",
            "inline(arrays_zip(series.date, series.rate, smoothed)) AS (date, rate, smoothed)",
        )
    )
