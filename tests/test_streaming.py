"""Tests that streaming output is independent of arrival order, batch size, restarts and replays."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from tests.support import day
from tradeloom.cli import main
from tradeloom.ingest.expected_sql import LOAD_FX_DAILY
from tradeloom.sources.tables import stream_table
from tradeloom.storage.table import Table
from tradeloom.storage.warehouse import (
    MART_PRODUCT_LOCATION,
    MART_TRADE_SUMMARY,
    TRADE_RAW,
)
from tradeloom.streaming import expected_sql as sql
from tradeloom.streaming import monitoring, queries, rates, trade

STREAMS = {
    "rates": (
        "rate_payloads",
        rates.ingest_payloads,
        rates.FEED_RATES,
        sql.STREAM_FX_INGEST,
    ),
    "medians": (
        "fx_daily",
        rates.track_monthly_medians,
        rates.LIVE_MEDIANS,
        sql.STREAM_FX_MONTHLY_MEDIAN,
    ),
    "flows": (
        "trade_raw",
        trade.track_country_flows,
        trade.LIVE_COUNTRY_FLOWS,
        sql.STREAM_TRADE_COUNTRY_FLOWS,
    ),
    "totals": (
        "run_results",
        monitoring.track_model_totals,
        monitoring.MODEL_TOTALS,
        sql.STREAM_RUN_RESULTS_TOTALS,
    ),
    "health": (
        "etl_log",
        monitoring.track_hourly_health,
        monitoring.HOURLY_HEALTH,
        sql.STREAM_ETL_HEALTH_HOURLY,
    ),
    "repairs": (
        "etl_log",
        monitoring.track_repairs,
        monitoring.FAILURE_REPAIRS,
        sql.STREAM_ETL_RETRY_MATCH,
    ),
}


def _inject_failure_after_write(monkeypatch, path: str) -> None:
    """Fail a micro-batch after it writes to the table but before Spark commits it to the checkpoint."""
    original_write = Table.replace_partitions

    def write_then_fail(table, batch_df):
        result = original_write(table, batch_df)
        if table.path == path:
            raise OSError("stopped")
        return result

    monkeypatch.setattr(Table, "replace_partitions", write_then_fail)


@pytest.mark.parametrize("name", ["rate_payloads", "fx_daily"])
def test_stream_table_rejects_missing_or_overwritable_source(spark, tmp_path, name):
    (tmp_path / "fx_daily").mkdir()
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), name)
