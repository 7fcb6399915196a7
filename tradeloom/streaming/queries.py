"""Queries that run each streaming job over an input table in a scratch warehouse and return its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.defaults import RUN_DATE
from tradeloom.quality.marts import compute_control_totals
from tradeloom.sources.tables import stream_table
from tradeloom.storage.table import TableSpec
from tradeloom.storage.warehouse import Warehouse
from tradeloom.streaming import marts, monitoring, rates, trade
from tradeloom.streaming.runner import run_available_now


def _run_and_read_target(
    stream_df: DataFrame,
    build_writer: Callable[[DataFrame, Warehouse], DataStreamWriter],
    target: TableSpec,
) -> DataFrame:
    warehouse = Warehouse.scratch(stream_df.sparkSession)
    run_available_now(build_writer(stream_df, warehouse))
    return warehouse.read(target)


def stream_fx_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quotes for each feed and date."""
    payloads = stream_table(spark, data_dir, "rate_payloads")
    return _run_and_read_target(payloads, rates.ingest_payloads, rates.FEED_RATES).drop(
        "landed_at"
    )


def stream_fx_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly median rate for each currency, including late-arriving rates."""
    return _run_and_read_target(
        stream_table(spark, data_dir, "fx_daily"),
        rates.track_monthly_medians,
        rates.LIVE_MEDIANS,
    )


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade lines from the latest valid version of each workbook."""
    return _run_and_read_target(
        stream_table(spark, data_dir, "workbooks"),
        trade.ingest_workbooks,
        trade.WORKBOOK_LINES,
    )


def stream_trade_country_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trade flows per country, accounting for late and revised reports."""
    trade_raw = stream_table(spark, data_dir, "trade_raw")
    return _run_and_read_target(
        trade_raw, trade.track_country_flows, trade.LIVE_COUNTRY_FLOWS
    ).drop("source_file")


def stream_run_results_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per model from deduplicated run reports."""
    documents = stream_table(spark, data_dir, "run_results")
    return _run_and_read_target(
        documents, monitoring.track_model_totals, monitoring.MODEL_TOTALS
    )


def stream_etl_health_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure rate of all loads over a one-hour sliding window."""
    log = stream_table(spark, data_dir, "etl_log")
    return _run_and_read_target(
        log, monitoring.track_hourly_health, monitoring.HOURLY_HEALTH
    )


def stream_etl_retry_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed load with its successful retry, if any."""
    log = stream_table(spark, data_dir, "etl_log")
    return _run_and_read_target(
        log, monitoring.track_repairs, monitoring.FAILURE_REPAIRS
    )
