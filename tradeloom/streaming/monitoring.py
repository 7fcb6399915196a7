"""Streaming ETL monitoring based on audit log rows and run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sha2, unix_micros, when, window
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.analytics.monitoring import IS_ERROR, IS_SUCCESS
from tradeloom.functions.dates import seconds_between
from tradeloom.ingest.run_reports import (
    QUARANTINED_REPORTS,
    parse_run_reports,
    build_audit_rows,
)
from tradeloom.operators.ordered import with_previous
from tradeloom.session import materialize
from tradeloom.storage.table import TableSpec, by_day, by_month
from tradeloom.storage.warehouse import Warehouse
from tradeloom.streaming.runner import build_stream_writer
from tradeloom.vocabulary import MODEL_PREFIX

HOURLY_HEALTH = TableSpec(
    "hourly_health",
    """interval_start timestamp, interval_end timestamp, runs bigint, failures bigint, failure_rate double,
       records_loaded bigint""",
    by_month("date_from_unix_date(int(floor(unix_seconds(interval_start) / 86400)))"),
)

LOAD_OUTCOMES = TableSpec(
    "load_outcomes",
    "source_name string, etl_date date, executed_at timestamp, succeeded boolean",
    by_day("etl_date"),
)
FAILURE_REPAIRS = TableSpec(
    "failure_repairs",
    "source_name string, etl_date date, failed_at timestamp, repaired_at timestamp, wait_seconds double",
    by_day("etl_date"),
)

_TOTALS_SCHEMA = "etl_date date, source_name string, runs bigint, failures bigint, records_loaded bigint, max_runtime double"
REPORT_TOTALS = TableSpec(
    "run_report_totals", f"digest string, {_TOTALS_SCHEMA}", by_day("etl_date")
)
MODEL_TOTALS = TableSpec("model_run_totals", _TOTALS_SCHEMA, by_day("etl_date"))


def track_hourly_health(log: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Track the failure rate of all loads over a one-hour window that slides every 15 minutes.

    The counts are held in Spark's state store, which grows by at most 96 rows per day (one per window).
    """
    windowed_df = (
        log.groupBy(window("executed_at", "1 hour", "15 minutes"))
        .agg(
            count("*").alias("runs"),
            expr(f"count_if({IS_ERROR}) AS failures"),
            expr("coalesce(sum(records_loaded), 0) AS records_loaded"),
        )
        .withColumn("failure_rate", expr("failures / runs"))
        .selectExpr(
            "window.start AS interval_start",
            "window.end AS interval_end",
            "* EXCEPT (window)",
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.table(HOURLY_HEALTH).upsert(batch_df, ["interval_start"])

    return build_stream_writer(windowed_df, warehouse, HOURLY_HEALTH, process_batch)


def match_successful_retries(
    outcomes_df: DataFrame, within_seconds: float
) -> DataFrame:
    """Match each failure to the next success for the same source and date, if it occurs within ``within_seconds``."""
    with_sort_key_df = outcomes_df.withColumn(
        "latest_first", -unix_micros("executed_at")
    )
    success_time = expr("if(succeeded, executed_at, NULL)")
    # Failures sort first on timestamp ties, so a simultaneous success does not count as a retry.
    order_cols = ["latest_first", "succeeded"]
    next_success_df = with_previous(
        with_sort_key_df, ["source_name", "etl_date"], order_cols, success_time, "next"
    )
    wait_seconds = seconds_between("executed_at", "next")
    is_within_limit = wait_seconds <= within_seconds
    return next_success_df.filter("NOT succeeded").select(
        "source_name",
        "etl_date",
        col("executed_at").alias("failed_at"),
        when(is_within_limit, col("next")).alias("repaired_at"),
        when(is_within_limit, wait_seconds).alias("wait_seconds"),
    )


def _distinct_union(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    return stored.unionByName(arrived).distinct()


def track_repairs(
    log: DataFrame, warehouse: Warehouse, within_seconds: float = 15 * 60
) -> DataStreamWriter:
    """Track loader failures and their successful retries. Models are excluded because they do not retry."""
    outcomes_df = log.filter(
        f"NOT startswith(source_name, '{MODEL_PREFIX}') AND ({IS_ERROR} OR {IS_SUCCESS})"
    ).selectExpr("source_name", "etl_date", "executed_at", f"{IS_SUCCESS} AS succeeded")
    outcomes_table = warehouse.table(LOAD_OUTCOMES)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        affected_partitions = outcomes_table.merge(
            batch_df.distinct(), _distinct_union
        ).partitions
        warehouse.table(FAILURE_REPAIRS).replace_partitions(
            match_successful_retries(
                outcomes_table.read(affected_partitions), within_seconds
            )
        )

    return build_stream_writer(outcomes_df, warehouse, FAILURE_REPAIRS, process_batch)


def track_model_totals(documents: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain daily totals per model from run reports.

    Per-report totals are stored with a hash of the report body, so duplicate reports are not double-counted.
    """
    report_totals_table = warehouse.table(REPORT_TOTALS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            parse_run_reports(batch_df.withColumn("digest", sha2("body", 256)))
        )
        warehouse.table(QUARANTINED_REPORTS).append(
            parsed_df.filter("reason IS NOT NULL"), f"{MODEL_TOTALS.name}-{batch_id}"
        )
        report_totals_df = (
            build_audit_rows(parsed_df, ["doc_id", "digest"])
            .groupBy("doc_id", "digest", "etl_date", "source_name")
            .agg(
                count("*").alias("runs"),
                expr(f"count_if({IS_ERROR}) AS failures"),
                expr("sum(greatest(records_loaded, 0)) AS records_loaded"),
                F.max("runtime_seconds").alias("max_runtime"),
            )
        )
        affected_partitions = report_totals_table.merge(
            report_totals_df.drop("doc_id"), _distinct_union
        ).partitions
        model_totals_df = (
            report_totals_table.read(affected_partitions)
            .groupBy("etl_date", "source_name")
            .agg(
                *(
                    F.sum(col_name).alias(col_name)
                    for col_name in ("runs", "failures", "records_loaded")
                ),
                F.max("max_runtime").alias("max_runtime"),
            )
        )
        warehouse.table(MODEL_TOTALS).replace_partitions(model_totals_df)

    return build_stream_writer(documents, warehouse, MODEL_TOTALS, process_batch)
