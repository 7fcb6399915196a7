"""Trade by product: top markets, concentration, drill-down totals and seasonality."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    desc,
    expr,
    lag,
    when,
    zeroifnull,
)

from tradeloom.analytics.countries import unpivot_by_direction
from tradeloom.functions.dates import month_number, period_start
from tradeloom.functions.numbers import money_sum, ratio
from tradeloom.functions.text import normalize_label
from tradeloom.models.flows import (
    EXPORT_VALUE,
    get_latest_per_series,
    filter_partner_product_lines,
)
from tradeloom.operators.ordered import get_top_n_per_group, with_running_totals
from tradeloom.operators.projection import append_null_row
from tradeloom.operators.skew import find_hot_keys
from tradeloom.session import materialize

# Product lines are flagged as core until their cumulative share of a country's exports reaches this threshold.
PARETO_THRESHOLD_PERCENT = 80


def aggregate_product_months(flows_df: DataFrame) -> DataFrame:
    """Sum flows by code across countries, returning one row per product and period with its ``month_number``."""
    return (
        flows_df.groupBy("product_id", "period")
        .agg(
            money_sum("exports").alias("exports"), money_sum("imports").alias("imports")
        )
        .withColumn("month_number", month_number(period_start("period")))
    )


def get_top_countries(yearly_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` buyers and suppliers per product and year, with their share of the market total."""
    market_keys = ["year", "product_id", "direction"]
    unpivoted_df = unpivot_by_direction(
        materialize(yearly_df), "year", "product_id", "country"
    ).filter("value > 0")
    totals_df = unpivoted_df.groupBy(*market_keys).agg(F.sum("value").alias("total"))
    return (
        get_top_n_per_group(
            unpivoted_df, market_keys, [desc("value"), "country"], count
        )
        .join(totals_df, market_keys)
        .select(
            *market_keys,
            "rank",
            "country",
            "value",
            ratio(col("value"), col("total")).alias("share"),
        )
    )


def compute_line_pareto(trade_raw_df: DataFrame) -> DataFrame:
    """Rank product lines by exports within each country and year, and compute their cumulative share.

    A series' monthly exports sum to its latest running total, so the monthly values need not be derived.
    """
    country_year_keys = ["group_label", "year"]
    product_lines_df = filter_partner_product_lines(trade_raw_df)
    line_exports_df = (
        get_latest_per_series(product_lines_df)
        .groupBy(
            *country_year_keys, normalize_label("product_name").alias("product_name")
        )
        .agg(money_sum(f"last.{EXPORT_VALUE}").alias("exports"))
        .filter("exports > 0")
        .selectExpr("*", "-exports AS largest_first", "1 AS lines")
    )
    hot_keys = find_hot_keys(product_lines_df, country_year_keys)
    ranked_df = with_running_totals(
        line_exports_df,
        country_year_keys,
        ["largest_first", "product_name"],
        ["lines", "exports"],
        hot_keys,
    )
    return ranked_df.select(
        *country_year_keys,
        "product_name",
        "exports",
        col("lines_so_far").alias("rank"),
        ratio(col("exports_so_far"), col("exports_total")).alias("cumulative_share"),
        expr(
            f"100 * (exports_so_far - exports) < {PARETO_THRESHOLD_PERCENT} * exports_total AS is_core"
        ),
    )


def rollup_product_hierarchy(mart_df: DataFrame) -> DataFrame:
    """Roll up the product mart to ``level`` 0 (grand total), 1 (year), 2 (product group) and 3 (product).

    The mart is pre-aggregated by product and country to reduce the number of rows that the rollup expands.
    """
    hierarchy_cols = ["year", "group_name", "product_id"]
    aggregated_df = mart_df.groupBy(*hierarchy_cols, "country_id").agg(
        F.sum("export_value_month").alias("exports"),
        F.sum("import_value_month").alias("imports"),
        F.count("*").alias("row_count"),
    )
    # Spark's rollup omits the grand total for empty input, so append a null row and filter out its groups afterwards.
    rollup = append_null_row(aggregated_df).rollup(*hierarchy_cols)
    totals_df = rollup.agg(
        expr(f"CAST({len(hierarchy_cols)} - bit_count(grouping_id()) AS int) AS level"),
        money_sum("exports").alias("exports"),
        money_sum("imports").alias("imports"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        count_distinct("country_id").alias("countries"),
    )
    return totals_df.filter("row_count > 0 OR level = 0").selectExpr(
        "level", "* EXCEPT (level)"
    )


def compute_market_concentration(yearly_df: DataFrame) -> DataFrame:
    """Compute export concentration and the number of markets gained and lost per product and year.

    ``concentration`` is the Herfindahl index, the sum of the squared market shares.
    """
    market_window = Window.partitionBy("product_id", "country").orderBy("year")
    product_stats_df = (
        yearly_df.filter("exports > 0")
        .withColumn("is_kept", lag("year").over(market_window) == col("year") - 1)
        .groupBy("year", "product_id")
        .agg(
            F.count("*").alias("markets"),
            money_sum("exports").alias("exports"),
            ratio(F.max("exports"), F.sum("exports")).alias("top_share"),
            expr("sum(pow(exports, 2)) / pow(sum(exports), 2) AS concentration"),
            count_if("is_kept").alias("kept"),
        )
    )
    prev_year_window = (
        Window.partitionBy("product_id").orderBy("year").rangeBetween(-1, -1)
    )
    return product_stats_df.withColumn(
        "markets_before", F.max("markets").over(prev_year_window)
    ).selectExpr(
        "* EXCEPT (kept, markets_before)",
        "if(markets_before IS NULL, NULL, markets - kept) AS gained",
        "markets_before - kept AS lost",
    )


def compute_seasonal_adjustment(monthly_df: DataFrame) -> DataFrame:
    """Decompose each product's monthly exports into a centred 12-month ``trend`` and multiplicative seasonality."""
    product_window = Window.partitionBy("product_id").orderBy("month_number")
    window_13m = product_window.rangeBetween(-6, 6)
    window_11m = product_window.rangeBetween(-5, 5)
    # 2x12 moving average: adding both sums counts the outer two months once and the inner eleven twice.
    centred_avg = (
        F.sum("exports").over(window_13m) + F.sum("exports").over(window_11m)
    ).cast("double") / 24
    ratio_to_trend = expr(
        "if(exports > 0 AND trend > 0, double(exports) / trend, NULL)"
    )
    calendar_month_window = Window.partitionBy("product_id", col("month_number") % 12)
    return (
        monthly_df.withColumn(
            "trend", when(F.count("*").over(window_13m) == 13, centred_avg)
        )
        .withColumn("seasonal_factor", avg(ratio_to_trend).over(calendar_month_window))
        .selectExpr(
            "product_id",
            "period",
            "exports",
            "trend",
            "seasonal_factor",
            "double(exports) / seasonal_factor AS adjusted_exports",
        )
    )
