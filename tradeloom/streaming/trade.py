"""Streaming ingestion of trade reports, including late, duplicate and revised reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.functions.text import is_not_in
from tradeloom.ingest import trade_reports
from tradeloom.models.flows import (
    EXPORT_VALUE,
    IMPORT_VALUE,
    IS_COUNTRY_LINE,
    RUNNING_TOTALS,
)
from tradeloom.schemas import MONEY
from tradeloom.session import materialize
from tradeloom.sources.sheets import extract_sheet_rows
from tradeloom.storage.table import BY_YEAR, TableSpec, WriteResult, by_month
from tradeloom.storage.warehouse import Warehouse
from tradeloom.streaming.runner import build_stream_writer
from tradeloom.vocabulary import MISCELLANEOUS_LABEL, TOTAL_LABEL

WORKBOOK_LINES = TableSpec(
    "workbook_lines", trade_reports.TRADE_LINES.schema, by_month("date")
)
LIVE_COUNTRY_FLOWS = TableSpec(
    "live_country_flows",
    f"""country string, year int, period string, export_runtotal {MONEY}, import_runtotal {MONEY},
        exports {MONEY}, imports {MONEY}, source_file string""",
    BY_YEAR,
)

_COUNTRY_MONTH_KEY = ["country", "year", "period"]
_VERSION_COLUMNS = ["source_file", "export_runtotal", "import_runtotal"]


def upsert_workbooks(
    warehouse: Warehouse, workbooks: DataFrame, write_id: str
) -> WriteResult:
    """Upsert lines from the latest valid workbook per file name; quarantine skipped files under ``write_id``."""
    sheet_rows_df = materialize(extract_sheet_rows(workbooks))
    outline_df = materialize(trade_reports.outline_reports(sheet_rows_df))
    warehouse.table(trade_reports.SKIPPED_FILES).append(
        trade_reports.skipped_files(outline_df), write_id
    )
    lines_df = trade_reports.accepted_lines(
        trade_reports.flatten_reports(sheet_rows_df, outline_df)
    )
    return warehouse.table(WORKBOOK_LINES).upsert_newer(
        lines_df, ["source_file"], ["file_idx"]
    )


def ingest_workbooks(workbooks: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Apply :func:`upsert_workbooks` to each micro-batch. Skipped or stale files never overwrite existing rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_workbooks(warehouse, batch_df, f"{WORKBOOK_LINES.name}-{batch_id}")

    return build_stream_writer(workbooks, warehouse, WORKBOOK_LINES, process_batch)


def _get_latest_reports(reports_df: DataFrame) -> DataFrame:
    return (
        reports_df.groupBy(*_COUNTRY_MONTH_KEY)
        .agg(F.max(struct(*_VERSION_COLUMNS)).alias("latest"))
        .select(*_COUNTRY_MONTH_KEY, "latest.*")
    )


def _recompute_flows(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    country_year_window = Window.partitionBy("country", "year").orderBy("period")
    return _get_latest_reports(
        stored.select(*arrived.columns).union(arrived)
    ).withColumns(
        {
            flow_col: (
                col(total_col) - zeroifnull(lag(total_col).over(country_year_window))
            ).cast(MONEY)
            for flow_col, total_col in RUNNING_TOTALS.items()
        }
    )


def track_country_flows(trade_raw: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain flows from the latest report per country and month. A late report also corrects the following month."""
    reports_df = (
        trade_raw.filter(IS_COUNTRY_LINE)
        .filter(is_not_in("name_complex", [TOTAL_LABEL, MISCELLANEOUS_LABEL]))
        .withColumnRenamed("name_complex", "country")
        .withColumnsRenamed(
            {EXPORT_VALUE: "export_runtotal", IMPORT_VALUE: "import_runtotal"}
        )
        .select(*_COUNTRY_MONTH_KEY, *_VERSION_COLUMNS)
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        warehouse.table(LIVE_COUNTRY_FLOWS).merge(
            _get_latest_reports(batch_df), _recompute_flows
        )

    return build_stream_writer(reports_df, warehouse, LIVE_COUNTRY_FLOWS, process_batch)
