"""Incremental warehouse updates from streaming rate payloads and workbooks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.models.incremental import update_models
from tradeloom.storage.audit import Run
from tradeloom.storage.table import WriteResult
from tradeloom.storage.warehouse import (
    FX_DAILY,
    MART_PRODUCT_LOCATION,
    MART_TRADE_SUMMARY,
    TRADE_RAW,
    Warehouse,
)
from tradeloom.streaming.rates import FEED_RATES, upsert_payloads
from tradeloom.streaming.runner import build_stream_writer
from tradeloom.streaming.trade import WORKBOOK_LINES, upsert_workbooks


def _load_payloads(run: Run, payloads: DataFrame) -> WriteResult:
    """Overwrite each affected date with the latest quotes from every feed, including those from earlier batches."""
    write_result = upsert_payloads(run.warehouse, payloads, run.run_id)
    run.table(FX_DAILY).upsert(
        run.table(FEED_RATES).read(write_result.partitions), ["date"]
    )
    return write_result


def _load_workbooks(run: Run, workbooks: DataFrame) -> WriteResult:
    """Replace each incoming file's rows with its latest version, rather than replacing the entire year."""
    write_result = upsert_workbooks(run.warehouse, workbooks, run.run_id)
    run.table(TRADE_RAW).upsert(
        run.table(WORKBOOK_LINES).read(write_result.partitions), ["source_file"]
    )
    return write_result


def track_marts(
    payloads: DataFrame, workbooks: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Incrementally update a refreshed warehouse's raw tables, staging tables and both marts to match a full rebuild.

    The sources are unioned into one stream to prevent concurrent writes to the marts. Each micro-batch logs one audit
    row per source and model under its processing date, and rewrites only the affected years and months.
    """
    warehouse.require(MART_TRADE_SUMMARY, MART_PRODUCT_LOCATION)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run = Run(
            warehouse, dt.datetime.now(dt.UTC).date(), f"marts-{batch_id}", retries=0
        )
        run.steps_together(
            {
                "exchange_rate": lambda: _load_payloads(
                    run, batch_df.filter("payload IS NOT NULL").select("payload.*")
                ),
                "trade_workbooks": lambda: _load_workbooks(
                    run, batch_df.filter("file IS NOT NULL").select("file.*")
                ),
            }
        )
        update_models(run, upsert=False)

    combined_df = payloads.select(struct("*").alias("payload")).unionByName(
        workbooks.select(struct("*").alias("file")), allowMissingColumns=True
    )
    return build_stream_writer(
        combined_df, warehouse, MART_TRADE_SUMMARY, process_batch
    )
