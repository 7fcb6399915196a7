"""Queries that run the source readers against a folder of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr

from tradeloom.schemas import ETL_LOG
from tradeloom.session import materialize
from tradeloom.sources.database import Database, resolve_database
from tradeloom.sources.sheets import (
    explode_sheet_cells,
    extract_sheet_rows,
    union_by_header,
)
from tradeloom.sources.tables import read_table

# Dictionary sheet headers for the export, import, English name and note columns.
DICTIONARY_HEADERS = {
    "export_text": "Вивіз",
    "import_text": "Ввіз",
    "name_eng": "Name",
    "note": "Примітка",
}


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of each workbook's first sheet, flagging unreadable files."""
    return explode_sheet_cells(
        extract_sheet_rows(read_table(spark, data_dir, "workbooks"))
    )


def stack_sheets_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the dictionary sheets, matching columns by header regardless of their position."""
    return union_by_header(
        read_table(spark, data_dir, "dict_sheet_rows"),
        "name_complex",
        DICTIONARY_HEADERS,
    )


def database_round_trip(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str = "etl_log_copy",
    append_from: dt.date = dt.date(2025, 12, 1),
) -> DataFrame:
    """Overwrite a database table with the ETL log rows before ``append_from``, append the rest, and read it back.

    ``database`` defaults to the one in the session config, then to an embedded in-process database, which works in
    local mode but not on a cluster. NaN and infinite runtimes are written to a separate string column, since the
    database cannot store them as numbers.
    """
    database = resolve_database(spark, database)
    schema = f"{ETL_LOG}, odd_runtime string"
    non_finite_runtime = expr(
        "if(abs(runtime_seconds) >= double('Infinity'), string(runtime_seconds), '')"
    )
    log_df = read_table(spark, data_dir, "etl_log").withColumn(
        "odd_runtime", non_finite_runtime
    )
    is_recent = col("etl_date") >= append_from
    database.replace(log_df.filter(~is_recent), table, schema)
    database.append(log_df.filter(is_recent), table, schema)
    stored_df = database.read(spark, table, schema, split_by="etl_date")
    runtime = coalesce("runtime_seconds", col("odd_runtime").try_cast("double"))
    return materialize(
        stored_df.withColumn("runtime_seconds", runtime).drop("odd_runtime")
    )
