"""Metrics relating trade to exchange rates, inflation and the policy rate.

Indicator tables are always broadcast because they have one row per calendar month, regardless of input size.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    last_day,
    lit,
    max_by,
    product,
    regr_count,
    trunc,
    when,
)

from tradeloom.analytics.rates import compute_benchmark_rates
from tradeloom.functions.dates import month_number
from tradeloom.functions.numbers import correlation, money_sum
from tradeloom.ingest.indicators import (
    check_inflation_pages,
    check_policy_pages,
    monthly_inflation,
    rate_changes,
)
from tradeloom.operators.asof import join_asof
from tradeloom.operators.projection import append_null_row
from tradeloom.schemas import MONEY_SUM
from tradeloom.storage.table import TableSpec
from tradeloom.vocabulary import DOLLAR, EURO, HOME_AREA

MACRO_PANEL = TableSpec(
    "macro_panel",
    f"""date date, exports {MONEY_SUM}, imports {MONEY_SUM}, usd_rate double, eur_rate double, inflation double,
        policy_rate double""",
)
INDICATORS = ("eur_rate", "exports", "imports", "inflation", "policy_rate", "usd_rate")
BENCHMARK_CURRENCIES = {"usd_rate": DOLLAR, "eur_rate": EURO}


def join_monthly(df: DataFrame, monthly_df: DataFrame, how: str = "left") -> DataFrame:
    """Broadcast join a lookup table with one row per ``month_date`` on the month of ``date``."""
    return df.join(
        broadcast(monthly_df), expr("trunc(date, 'month') = month_date"), how
    ).drop("month_date")


def compute_chained_inflation(pages_df: DataFrame) -> DataFrame:
    """Chain each area's monthly inflation into a cumulative ``price_index`` and a rolling 12-month ``annual_index``."""
    monthly_df = (
        monthly_inflation(check_inflation_pages(pages_df))
        .filter("inflation > 0")
        .groupBy("area", "date")
        .agg(avg("inflation").alias("inflation"))
    )
    window = Window.partitionBy("area").orderBy("month_number")
    cumulative_window = window.rangeBetween(Window.unboundedPreceding, 0)
    rolling_window = window.rangeBetween(-11, 0)
    growth = product(col("inflation") / 100)
    return monthly_df.withColumn("month_number", month_number("date")).select(
        *monthly_df.columns,
        (100 * growth.over(cumulative_window)).alias("price_index"),
        when(
            count("*").over(rolling_window) == 12, 100 * growth.over(rolling_window)
        ).alias("annual_index"),
    )


def compute_real_rates(daily_rates_df: DataFrame, inflation_df: DataFrame) -> DataFrame:
    """Compute mean and closing policy rates per area and month, and deflate the mean by trailing annual inflation."""
    monthly_df = daily_rates_df.groupBy(
        "area", trunc("date", "month").alias("month_date")
    ).agg(
        expr("int(count(*)) AS days"),
        avg("rate_pct").alias("mean_rate_pct"),
        max_by("rate_pct", "date").alias("closing_rate_pct"),
    )
    return (
        monthly_df.withColumnRenamed("month_date", "date")
        .join(
            inflation_df.select("area", "date", "annual_index"),
            ["area", "date"],
            "left",
        )
        .withColumn(
            "real_rate_pct",
            expr("100 * (try_divide(100 + mean_rate_pct, annual_index) - 1)"),
        )
    )


def with_indicators(
    monthly_df: DataFrame,
    fx_daily_df: DataFrame,
    pages_df: DataFrame,
    area: str = HOME_AREA,
) -> DataFrame:
    """Add monthly median FX rates, inflation and the closing policy rate to a DataFrame with one row per ``date``."""
    pages_df = pages_df.filter(col("area") == area)
    inflation_df = compute_chained_inflation(pages_df).selectExpr(
        "date AS month_date", "inflation"
    )
    rate_changes_df = rate_changes(check_policy_pages(pages_df)).selectExpr(
        "area", "start_date AS day", "rate_pct AS policy_rate"
    )
    enriched_df = join_monthly(
        join_monthly(
            monthly_df, compute_benchmark_rates(fx_daily_df, BENCHMARK_CURRENCIES)
        ),
        inflation_df,
    )
    month_ends_df = enriched_df.withColumns(
        {"area": lit(area), "day": last_day("date")}
    )
    return join_asof(month_ends_df, rate_changes_df, ["area"], "day").drop(
        "area", "day"
    )


def build_monthly_panel(
    balance_df: DataFrame, fx_daily_df: DataFrame, pages_df: DataFrame
) -> DataFrame:
    """Return one row per month with total trade and macro indicators. Missing indicator values are null."""
    totals_df = balance_df.groupBy("date").agg(
        money_sum("exports").alias("exports"), money_sum("imports").alias("imports")
    )
    return with_indicators(totals_df, fx_daily_df, pages_df)


def compute_correlations(
    panel_df: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Compute the Pearson correlation of each pair of indicators over the months where both are non-null."""
    pairs_sql = ", ".join(
        f"'{first}', '{second}', double({first}), double({second})"
        for first, second in itertools.combinations(indicators, 2)
    )
    num_pairs = len(indicators) * (len(indicators) - 1) // 2
    # An all-null row keeps every pair in the output when the panel is empty, without affecting the aggregates.
    return (
        append_null_row(panel_df)
        .selectExpr(
            f"stack({num_pairs}, {pairs_sql}) AS (indicator_a, indicator_b, a, b)"
        )
        .groupBy("indicator_a", "indicator_b")
        .agg(
            regr_count("a", "b").alias("months"),
            correlation(col("a"), col("b")).alias("correlation"),
        )
    )


def convert_to_local_currency(
    balance_df: DataFrame,
    fx_daily_df: DataFrame,
    pages_df: DataFrame,
    base_month: dt.date,
) -> DataFrame:
    """Convert each country's monthly trade to local currency, euros, and local currency at ``base_month`` prices."""
    base_index = F.max(when(col("date") == base_month, col("price_index"))).over(
        Window.partitionBy("area")
    )
    price_index_df = compute_chained_inflation(
        pages_df.filter(col("area") == HOME_AREA)
    ).select(
        col("date").alias("month_date"), "price_index", base_index.alias("base_index")
    )
    conversions = {
        "local": "double({}) * usd_rate",
        "eur": "double({}) * usd_rate / eur_rate",
        "real": "try_divide(double({}) * usd_rate * base_index, price_index)",
    }
    conversion_exprs = [
        f"{template.format(flow)} AS {flow}_{unit}"
        for unit, template in conversions.items()
        for flow in ("exports", "imports")
    ]
    enriched_df = join_monthly(
        join_monthly(
            balance_df, compute_benchmark_rates(fx_daily_df, BENCHMARK_CURRENCIES)
        ),
        price_index_df,
    )
    return enriched_df.selectExpr("country", "date", *conversion_exprs)


def compute_usd_lag_correlations(
    monthly_df: DataFrame, fx_daily_df: DataFrame, max_lag: int = 6, min_months: int = 3
) -> DataFrame:
    """Correlate each product's monthly trade with the USD rate lagged by 0 to ``max_lag`` months."""
    usd_rates_df = compute_benchmark_rates(fx_daily_df, {"usd_rate": DOLLAR}).select(
        month_number("month_date").alias("rate_month"), "usd_rate"
    )
    has_min_months = count("usd_rate") >= min_months
    return (
        monthly_df.selectExpr("*", f"explode(sequence(0, {max_lag})) AS lag_months")
        .join(
            broadcast(usd_rates_df),
            expr("month_number - lag_months = rate_month"),
            "left",
        )
        .groupBy("product_id", "lag_months")
        .agg(
            count("usd_rate").alias("months"),
            when(
                has_min_months, correlation(expr("double(exports)"), col("usd_rate"))
            ).alias("export_correlation"),
            when(
                has_min_months, correlation(expr("double(imports)"), col("usd_rate"))
            ).alias("import_correlation"),
        )
    )
