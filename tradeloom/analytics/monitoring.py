"""ETL monitoring metrics from the audit log: health, outages, freshness and run anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, expr, unix_micros

from tradeloom.functions.dates import seconds_between
from tradeloom.functions.numbers import finite_or_null
from tradeloom.operators.joins import join_aggregated
from tradeloom.operators.medians import compute_exact_medians
from tradeloom.operators.ordered import with_previous
from tradeloom.operators.skew import find_hot_keys
from tradeloom.vocabulary import ERROR, SUCCESS, WARNING

# Compare statuses case-insensitively because loaders and models use different casing.
IS_SUCCESS = f"upper(status) = '{SUCCESS}'"
IS_ERROR = f"upper(status) = '{ERROR}'"
IS_WARNING = f"upper(status) = '{WARNING}'"


def compute_daily_health(log_df: DataFrame) -> DataFrame:
    """Aggregate runs, failures, warnings, empty loads, row counts and runtimes per source and day."""
    runtime = finite_or_null(col("runtime_seconds"))
    return log_df.groupBy("source_name", "etl_date").agg(
        count("*").alias("runs"),
        expr(f"count_if({IS_ERROR}) AS failures"),
        expr(f"count_if({IS_WARNING}) AS warnings"),
        expr(f"count_if({IS_SUCCESS} AND records_loaded = 0) AS empty_loads"),
        expr("coalesce(sum(records_loaded), 0) AS records_loaded"),
        avg(runtime).alias("mean_runtime"),
        F.max(runtime).alias("max_runtime"),
    )


def find_failure_streaks(log_df: DataFrame) -> DataFrame:
    """Find each source's streaks of consecutive failed runs and their time to recovery.

    Failures are grouped by the next successful run, so a single backward scan finds both streaks and recovery times.
    """
    outcomes_df = log_df.filter(f"{IS_ERROR} OR {IS_SUCCESS}")
    runs_df = (
        outcomes_df.groupBy("source_name", "executed_at")
        .agg(expr(f"bool_or({IS_ERROR}) AS failed"))
        .withColumn("latest_first", -unix_micros("executed_at"))
    )
    success_time = expr("if(failed, NULL, executed_at)")
    hot_keys = find_hot_keys(outcomes_df, ["source_name"])
    return (
        with_previous(
            runs_df,
            ["source_name"],
            ["latest_first"],
            success_time,
            "recovered_at",
            hot_keys,
        )
        .filter("failed")
        .groupBy("source_name", "recovered_at")
        .agg(
            F.min("executed_at").alias("first_failed_at"),
            F.max("executed_at").alias("last_failed_at"),
            count("*").alias("failed_runs"),
        )
        .select(
            "source_name",
            "first_failed_at",
            "last_failed_at",
            "failed_runs",
            "recovered_at",
        )
        .withColumn(
            "outage_seconds", seconds_between("first_failed_at", "recovered_at")
        )
    )


def compute_source_freshness(log_df: DataFrame) -> DataFrame:
    """Compute each source's gaps between non-empty loads and its staleness as of the log's latest date, not today."""
    daily_df = log_df.groupBy("source_name", "etl_date").agg(
        expr(
            f"if(bool_or({IS_SUCCESS} AND records_loaded > 0), etl_date, NULL) AS good_date"
        ),
        expr(
            "min(struct(-unix_micros(executed_at) AS latest_first, upper(status) AS status)) AS last_run"
        ),
    )
    previous_load_date = expr(
        "lag(good_date) IGNORE NULLS OVER (PARTITION BY source_name ORDER BY etl_date)"
    )
    source_stats_df = (
        daily_df.withColumn("gap", datediff("good_date", previous_load_date))
        .groupBy("source_name")
        .agg(
            count("good_date").alias("good_days"),
            F.max("good_date").alias("last_good_date"),
            F.max("gap").alias("longest_gap_days"),
            F.min("last_run")["status"].alias("last_status"),
        )
    )
    stale_days = datediff(
        log_df.select(F.max("etl_date")).scalar(), "last_good_date"
    ).alias("stale_days")
    return source_stats_df.select(
        "source_name",
        "good_days",
        "last_good_date",
        stale_days,
        "longest_gap_days",
        "last_status",
    )


def detect_run_anomalies(
    log_df: DataFrame, slow_factor: float = 4.0, low_volume_factor: float = 0.5
) -> DataFrame:
    """Return successful runs with an unusually long runtime or low row count relative to their source's median."""
    runs_df = log_df.filter(IS_SUCCESS).withColumn(
        "finite_runtime", finite_or_null(col("runtime_seconds"))
    )
    metrics_df = runs_df.selectExpr(
        "source_name",
        "finite_runtime AS median_runtime",
        "double(records_loaded) AS median_records",
    )
    medians_df = compute_exact_medians(
        metrics_df, ["source_name"], ["median_runtime", "median_records"]
    )
    return (
        join_aggregated(runs_df, medians_df, ["source_name"])
        .selectExpr(
            "source_name",
            "executed_at",
            "runtime_seconds",
            "records_loaded",
            "median_runtime",
            "median_records",
            f"(finite_runtime > {slow_factor} * median_runtime) IS TRUE AS is_slow",
            f"(records_loaded < {low_volume_factor} * median_records) IS TRUE AS is_thin",
        )
        .filter("is_slow OR is_thin")
    )
