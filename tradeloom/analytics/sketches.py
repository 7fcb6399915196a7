"""Approximate aggregations using fixed-size, mergeable sketches, so no task has to collect a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    xxhash64,
)

from tradeloom.functions.numbers import is_finite
from tradeloom.models.flows import IS_PRODUCT_LINE
from tradeloom.storage.table import BY_YEAR, TableSpec
from tradeloom.vocabulary import MODEL_PREFIX

LINK_SKETCHES = TableSpec(
    "trade_link_sketches",
    "year int, period string, row_count bigint, sketch binary",
    BY_YEAR,
)

# Gives a rank error of at most 1 / 2000.
_QUANTILE_ACCURACY = 2_000
# Gives a standard error of about 0.6 percent in the distinct count.
_HLL_PRECISION = 15
# Gives a rank error of about 0.2 percent.
_KLL_SIZE = 2_000


def estimate_flow_quantiles(flows_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of monthly exports per product and year."""
    quantiles_expr = f"percentile_approx(double(export_value_month), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    return (
        flows_df.groupBy("product_id", "year")
        .agg(count("*").alias("flows"), expr(f"{quantiles_expr} AS q"))
        .selectExpr(
            "product_id", "year", "flows", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def build_monthly_link_sketches(trade_raw_df: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of each month's reported links. A link is a (country, product line) pair."""
    return (
        trade_raw_df.filter(IS_PRODUCT_LINE)
        .groupBy("year", "period")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(
                xxhash64("group_label", "product_name"), _HLL_PRECISION
            ).alias("sketch"),
        )
    )


def estimate_distinct_links(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct link counts per month, per year and overall by merging the monthly sketches."""
    levels_expr = (
        "stack(3, 'month', period, 'year', string(year), 'all', 'all') AS (level, span)"
    )
    return (
        sketches_df.selectExpr(levels_expr, "row_count", "sketch")
        .groupBy("level", "span")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("links"),
        )
    )


def estimate_runtime_percentiles(etl_log_df: DataFrame, days: int = 7) -> DataFrame:
    """Estimate p50 and p95 runtimes for loaders and for models over a trailing window of ``days`` days.

    Daily KLL sketches are built once and merged for each window.
    """
    step_kind = expr(
        f"if(startswith(source_name, '{MODEL_PREFIX}'), 'model', 'loader') AS step_kind"
    )
    daily_sketches_df = (
        etl_log_df.filter(is_finite("runtime_seconds"))
        .groupBy(step_kind, "etl_date")
        .agg(
            count("*").alias("runs"),
            kll_sketch_agg_double("runtime_seconds", _KLL_SIZE).alias("sketch"),
        )
    )
    return (
        daily_sketches_df.selectExpr("*", f"explode(sequence(0, {days - 1})) AS age")
        .groupBy("step_kind", date_add("etl_date", "age").alias("etl_date"))
        .agg(
            F.min("age").alias("youngest"),
            F.sum("runs").alias("runs"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
        .filter("youngest = 0")
        .selectExpr(
            "step_kind",
            "etl_date",
            "runs",
            "kll_sketch_get_quantile_double(sketch, 0.5D) AS p50",
            "kll_sketch_get_quantile_double(sketch, 0.95D) AS p95",
        )
    )
