"""Trade metrics by partner country, derived from a balance table with one row per country and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, year

from tradeloom.functions.dates import month_number
from tradeloom.functions.numbers import money_sum, ratio, safe_divide
from tradeloom.functions.text import is_not_in
from tradeloom.models.flows import country_flows
from tradeloom.operators.ordered import with_running_totals
from tradeloom.operators.skew import find_hot_keys
from tradeloom.schemas import MONEY_SUM
from tradeloom.session import materialize
from tradeloom.vocabulary import EXCLUDED_LABELS


def compute_monthly_balance(trade_raw_df: DataFrame) -> DataFrame:
    """Compute exports, imports, trade balance and the export-to-import ratio per partner country and month."""
    return (
        country_flows(trade_raw_df.filter(is_not_in("name_complex", EXCLUDED_LABELS)))
        .groupBy("country", "date")
        .agg(
            money_sum("export_value_month").alias("exports"),
            money_sum("import_value_month").alias("imports"),
        )
        .withColumns(
            {
                "balance": expr(f"CAST(exports - imports AS {MONEY_SUM})"),
                "cover_ratio": safe_divide(col("exports"), col("imports")),
            }
        )
    )


def unpivot_by_direction(df: DataFrame, *keys: str) -> DataFrame:
    """Unpivot ``exports`` and ``imports`` into two rows with ``direction`` and ``value`` columns."""
    return df.selectExpr(
        *keys, "stack(2, 'export', exports, 'import', imports) AS (direction, value)"
    )


def build_trade_map(
    balance_df: DataFrame, aliases_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Aggregate yearly trade per canonical country, with its turnover share and rank within the year.

    An ambiguous alias resolves to its lowest country ID. Unmatched labels are grouped into one unranked row per year.
    """
    country_ids_df = aliases_df.groupBy(col("name_for_stg").alias("country")).agg(
        F.min("country_id").alias("country_id")
    )
    yearly_df = materialize(
        balance_df.join(country_ids_df, "country", "left")
        .groupBy(year("date").alias("year"), "country_id")
        .agg(
            money_sum("exports").alias("exports"), money_sum("imports").alias("imports")
        )
        .withColumn("largest_first", expr("-(exports + imports)"))
    )
    rank_groups_df = yearly_df.groupBy("year", "largest_first").agg(
        count("country_id").alias("countries"),
        expr("sum(exports + imports) AS turnover"),
    )
    hot_keys = find_hot_keys(yearly_df, ["year"])
    rank_groups_df = with_running_totals(
        rank_groups_df, ["year"], ["largest_first"], ["countries", "turnover"], hot_keys
    )
    return (
        yearly_df.join(rank_groups_df, ["year", "largest_first"])
        .join(
            countries_df.select("country_id", "alpha2", "alpha3", "name_en"),
            "country_id",
            "left",
        )
        .select(
            "year",
            "country_id",
            "alpha2",
            "alpha3",
            "name_en",
            "exports",
            "imports",
            ratio(expr("exports + imports"), col("turnover_total")).alias(
                "turnover_share"
            ),
            expr(
                "if(country_id IS NULL, NULL, 1 + countries_so_far - countries) AS turnover_rank"
            ),
        )
    )


def compute_growth_trends(balance_df: DataFrame) -> DataFrame:
    """Compute each country's rolling totals over 12 calendar months and its monthly year-over-year ratios."""
    window = Window.partitionBy("country").orderBy("month_number")
    rolling_window = window.rangeBetween(-11, 0)
    prior_year_window = window.rangeBetween(-12, -12)
    return balance_df.withColumn("month_number", month_number("date")).select(
        "country",
        "date",
        F.sum("exports").over(rolling_window).alias("exports_12m"),
        F.sum("imports").over(rolling_window).alias("imports_12m"),
        count("*").over(rolling_window).cast("int").alias("months_present"),
        safe_divide(col("exports"), F.sum("exports").over(prior_year_window)).alias(
            "export_yoy"
        ),
        safe_divide(col("imports"), F.sum("imports").over(prior_year_window)).alias(
            "import_yoy"
        ),
    )


def pivot_by_month(balance_df: DataFrame) -> DataFrame:
    """Pivot to one row per country, year and direction, with a column per month. Unreported months are null."""
    unpivoted_df = unpivot_by_direction(
        balance_df, "country", "year(date) AS year", "month(date) AS month"
    )
    return unpivoted_df.groupBy("country", "year", "direction").agg(
        *(
            expr(f"sum(value) FILTER (WHERE month = {month}) AS m{month:02}")
            for month in range(1, 13)
        ),
        F.sum("value").alias("whole_year"),
    )
