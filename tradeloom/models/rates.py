"""Monthly median exchange rates and their change ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, trunc

from tradeloom.functions.numbers import finite_or_null
from tradeloom.operators.medians import compute_exact_medians
from tradeloom.operators.ordered import with_previous
from tradeloom.operators.skew import HotKeys, find_hot_keys
from tradeloom.session import materialize

# A currency renamed mid-month has two rows for that month, so the name breaks the tie.
MONTH_ORDER = ["month_date", "currency_name"]


def compute_monthly_medians(
    fx_daily: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute the exact median of the finite rates per currency code, currency name and month."""
    rates = fx_daily.select(
        "currency_code",
        "currency_name",
        trunc("date", "month").alias("month_date"),
        finite_or_null(col("rate")).alias("median_rate_to_uah"),
    )
    return compute_exact_medians(
        rates,
        ["currency_code", "currency_name", "month_date"],
        ["median_rate_to_uah"],
        hot=hot_keys,
    )


def with_rate_change(medians: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    """Add each median's ratio to the currency's previous median, and formatted month strings for the reporting tool."""
    lagged = with_previous(
        medians,
        ["currency_code"],
        MONTH_ORDER,
        struct("median_rate_to_uah"),
        "previous",
        hot_keys,
    )
    return lagged.selectExpr(
        "currency_code",
        "currency_name",
        "month_date",
        "date_format(month_date, 'yyyy-MM-dd') AS mon_01date",
        "date_format(month_date, 'yyyy-MM') AS period",
        "median_rate_to_uah",
        "try_divide(median_rate_to_uah, previous.median_rate_to_uah) AS median_rate_change_ratio",
    )


def compute_monthly_rates(fx_daily: DataFrame) -> DataFrame:
    """Compute monthly median rates and change ratios. A ratio above 1 means UAH depreciated against the currency."""
    hot_keys = find_hot_keys(fx_daily, ["currency_code"])
    medians = compute_monthly_medians(fx_daily, hot_keys)
    # Skew in the daily rates rarely carries over to the monthly medians, so resample the medians for hot keys.
    return (
        with_rate_change(materialize(medians))
        if hot_keys.found
        else with_rate_change(medians, hot_keys)
    )
