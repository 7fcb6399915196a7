"""Check trade reports for internal consistency and reconcile them against reissues and source page links."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    day,
    expr,
    lag,
    month,
    size,
    struct,
)

from tradeloom.functions.dates import month_number, period_start
from tradeloom.functions.numbers import finite_or_null, ratio
from tradeloom.functions.text import normalize_label, trim_space
from tradeloom.models.flows import (
    EXPORT_VALUE,
    IMPORT_VALUE,
    IS_COUNTRY_LINE,
    IS_PRODUCT_LINE,
    PRODUCT_SERIES_KEYS,
    get_latest_per_series,
    with_previous_totals,
)
from tradeloom.operators.skew import apply_with_single_shuffle
from tradeloom.schemas import MONEY_SUM
from tradeloom.session import materialize_with_metrics
from tradeloom.vocabulary import MISCELLANEOUS_LABEL, TOTAL_LABEL

# Country label of a raw line; null if it is neither a country line nor a product line.
COUNTRY_LABEL = f"CASE WHEN {IS_COUNTRY_LINE} THEN name_complex WHEN {IS_PRODUCT_LINE} THEN group_label END"

# Published percentages have one decimal place, so allow for rounding error.
PERCENT_TOLERANCE = 0.051


def _build_gap_aggregates(is_total: str, prefix: str) -> list[Column]:
    """Build aggregates comparing lines matching ``is_total`` with the sum of the rest, aliased using ``prefix``."""
    agg_exprs = []
    for direction, value_column in (("export", EXPORT_VALUE), ("import", IMPORT_VALUE)):
        reported_sum = f"sum({value_column}) FILTER (WHERE {is_total})"
        detail_sum = f"sum({value_column}) FILTER (WHERE NOT ({is_total}))"
        agg_exprs += [
            f"CAST({reported_sum} AS {MONEY_SUM}) AS reported_{direction}",
            f"CAST({detail_sum} AS {MONEY_SUM}) AS {prefix}_{direction}",
            f"CAST(coalesce({reported_sum}, 0) - coalesce({detail_sum}, 0) AS {MONEY_SUM}) AS {direction}_gap",
        ]
    return [*map(expr, agg_exprs), expr(f"count_if(NOT ({is_total})) AS {prefix}_rows")]


def compute_country_product_gaps(trade_raw: DataFrame) -> DataFrame:
    """Compare the reported total with the sum of products per file and country, deduplicating repeated loads."""
    group_keys = ["source_file", "country"]

    def aggregate_gaps(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy(*group_keys)
            .agg(*_build_gap_aggregates("product_name IS NULL", "product"))
        )

    labeled_df = trade_raw.withColumn("country", trim_space(expr(COUNTRY_LABEL)))
    return apply_with_single_shuffle(
        labeled_df.filter(~col("country").isin(TOTAL_LABEL, MISCELLANEOUS_LABEL)),
        group_keys,
        aggregate_gaps,
    )


def compute_file_total_gaps(trade_raw: DataFrame) -> DataFrame:
    """Compare each file's total row with the sum of its country lines. A gap indicates missing or duplicate lines."""
    lines_df = trade_raw.filter(
        f"{IS_COUNTRY_LINE} AND name_complex IS NOT NULL"
    ).distinct()
    lines_df = lines_df.withColumn(
        "is_total", trim_space("name_complex") == TOTAL_LABEL
    )
    return lines_df.groupBy("source_file").agg(
        *_build_gap_aggregates("is_total", "country")
    )


def compare_published_growth(trade_raw: DataFrame) -> DataFrame:
    """Recompute each product line's exports as a percentage of the prior year and compare with the published value."""
    lines_df = (
        trade_raw.filter(IS_PRODUCT_LINE)
        .groupBy(
            "group_label", normalize_label("product_name").alias("product_name"), "date"
        )
        .agg(
            F.max(EXPORT_VALUE).alias("export_runtotal"),
            F.max(finite_or_null(col("export_percent_to_period_of_prev_year"))).alias(
                "published_pct"
            ),
        )
    )
    yoy_window = Window.partitionBy(
        "group_label", "product_name", month("date"), day("date")
    ).orderBy("date")
    return (
        lines_df.withColumn(
            "before", lag(struct("date", "export_runtotal")).over(yoy_window)
        )
        .filter("year(before.date) = year(date) - 1 AND before.export_runtotal > 0")
        .withColumn(
            "computed_pct",
            100 * ratio(col("export_runtotal"), col("before.export_runtotal")),
        )
        .withColumn(
            "agrees", expr(f"abs(computed_pct - published_pct) <= {PERCENT_TOLERANCE}")
        )
        .drop("before")
    )


def find_series_anomalies(trade_raw: DataFrame) -> DataFrame:
    """Find product series where duplicates, gaps, decreasing exports or newly null imports distort monthly flows."""
    period_count = size(collect_set("period"))
    month_span = (
        month_number(period_start(F.max("period")))
        - month_number(period_start(F.min("period")))
        + 1
    )
    return (
        with_previous_totals(trade_raw.filter(IS_PRODUCT_LINE), PRODUCT_SERIES_KEYS)
        .groupBy(*PRODUCT_SERIES_KEYS)
        .agg(
            (count("*") - period_count).alias("repeated_rows"),
            (month_span - period_count).cast("bigint").alias("missing_months"),
            expr(f"count_if({EXPORT_VALUE} < previous.{EXPORT_VALUE}) AS export_falls"),
            expr(
                f"count_if({IMPORT_VALUE} IS NULL AND previous.{IMPORT_VALUE} IS NOT NULL) AS imports_lost"
            ),
        )
        .filter(
            "greatest(repeated_rows, missing_months, export_falls, imports_lost) > 0"
        )
    )


def find_respelled_lines(trade_raw: DataFrame) -> DataFrame:
    """Find product lines reported under multiple spellings in one year and compute their double-counted exports.

    Each spelling starts a new year-to-date series, so the monthly flows add up to the sum of every spelling's final
    running total. Only the latest of those totals is correct.
    """
    latest_df = get_latest_per_series(trade_raw.filter(IS_PRODUCT_LINE))
    latest_total = f"max(last).{EXPORT_VALUE}"
    return (
        latest_df.groupBy(
            "group_label", normalize_label("product_name").alias("product_name"), "year"
        )
        .agg(
            count("*").alias("spellings"),
            expr(f"{latest_total} AS export_runtotal"),
            expr(
                f"CAST(sum(last.{EXPORT_VALUE}) - {latest_total} AS {MONEY_SUM}) AS overstated_exports"
            ),
        )
        .filter("spellings > 1")
    )


def find_revised_lines(stored_df: DataFrame, reissued_df: DataFrame) -> DataFrame:
    """Return the lines added, removed or revised by a reissue, for periods present in both inputs.

    The inputs are unioned and aggregated, which needs only one shuffle and matches labels null-safely.
    """
    line_keys = ["period", "group_label", "name_complex"]
    columns = [*line_keys, EXPORT_VALUE, IMPORT_VALUE]
    reissued_df, metrics = materialize_with_metrics(
        reissued_df.select(*columns), periods=collect_set("period")
    )
    stored_df = stored_df.filter(col("period").isin(metrics["periods"])).select(
        *columns
    )
    shared_periods = [
        period for (period,) in stored_df.select("period").distinct().collect()
    ]
    union_df = stored_df.selectExpr("*", "false AS is_new").unionByName(
        reissued_df.filter(col("period").isin(shared_periods)).selectExpr(
            "*", "true AS is_new"
        )
    )
    max_exprs = [
        expr(f"max({EXPORT_VALUE}) FILTER (WHERE NOT is_new) AS old_export"),
        expr(f"max({EXPORT_VALUE}) FILTER (WHERE is_new) AS new_export"),
        expr(f"max({IMPORT_VALUE}) FILTER (WHERE NOT is_new) AS old_import"),
        expr(f"max({IMPORT_VALUE}) FILTER (WHERE is_new) AS new_import"),
    ]
    comparison_df = apply_with_single_shuffle(
        union_df, line_keys, lambda df: df.groupBy(*line_keys).agg(*max_exprs)
    )
    return comparison_df.filter(
        "NOT (old_export <=> new_export AND old_import <=> new_import)"
    ).selectExpr(
        *line_keys,
        "CASE WHEN old_export IS NULL THEN 'added' WHEN new_export IS NULL THEN 'removed' ELSE 'revised' END AS change",
        *comparison_df.columns[len(line_keys) :],
    )


def get_landing_status(
    links_df: DataFrame, delivery_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Classify each linked file as ``missing``, ``landed`` or ``repeated`` based on its delivery count."""
    link_counts_df = links_df.groupBy("file_name").agg(
        count("*").alias("link_count"), count_distinct("page_id").alias("page_count")
    )
    downloads_df = functools.reduce(
        DataFrame.union,
        (
            df.selectExpr("source_file AS file_name", "file_idx").distinct()
            for df in delivery_dfs
        ),
    )
    return link_counts_df.join(
        downloads_df.groupBy("file_name").count(), "file_name", "left"
    ).selectExpr(
        *link_counts_df.columns,
        "coalesce(count, 0) AS deliveries",
        "CASE WHEN count IS NULL THEN 'missing' WHEN count = 1 THEN 'landed' ELSE 'repeated' END AS state",
    )
