"""Batch and streaming readers that load folders of downloaded files with the landing table schemas.

Each file is decoded by the task that reads it. Its ``file_idx`` is joined on afterwards from the path listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    regexp_replace,
    replace,
    shiftleft,
    split_part,
    timestamp_seconds,
    to_date,
    unix_millis,
    url_decode,
    xxhash64,
)

from tradeloom.operators.ordered import with_row_numbers
from tradeloom.session import materialize
from tradeloom.sources.sheets import decode_sheets

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _uri_to_path(uri_col: str) -> Column:
    without_scheme = regexp_replace(uri_col, r"\A[^/]*/+", "/")
    return url_decode(replace(without_scheme, lit("+"), lit("%2B"))).alias("path")


def _path_part(levels_up: int) -> Column:
    return split_part("path", lit("/"), lit(-1 - levels_up))


def _select_file_columns(files: DataFrame) -> DataFrame:
    return files.select(
        _uri_to_path("_metadata.file_path"),
        col("modificationTime").alias("landed_at"),
        "content",
    )


def _scan(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Scan ``folder`` recursively and return the files (``path``, ``landed_at``, ``content``) and a ``file_idx`` lookup.

    Spark lists empty files but never reads them. Empty downloads must be reported, so they are added back from Spark's
    file listing, which stays in the JVM, with empty content and the Unix epoch as their timestamp.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    uris = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uris, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    paths_df = DataFrame(uri_dataset.toDF(), spark).select(_uri_to_path("value"))
    contents_df = _select_file_columns(files)
    file_index_df = materialize(with_row_numbers(paths_df, ["path"], "file_idx"))
    empty_files_df = file_index_df.join(contents_df, "path", "left_anti").select(
        "path", timestamp_seconds(lit(0)), lit(b"")
    )
    return contents_df.union(empty_files_df), file_index_df


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file under ``folder``: ``path``, ``landed_at``, ``content``, and ``file_idx`` in path order."""
    contents_df, file_index_df = _scan(spark, folder)
    return contents_df.join(file_index_df, "path")


def stream_files(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream files as they arrive, with the same columns as :func:`read_files`. Empty files are skipped.

    Future paths are unknown, so ``file_idx`` is derived from the arrival time: later files get a higher index.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    file_reader = reader.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
    )
    file_idx = shiftleft(unix_millis("landed_at"), 20) + pmod(
        xxhash64("path"), lit(1 << 20)
    )
    return _select_file_columns(file_reader.load(folder)).withColumn(
        "file_idx", file_idx
    )


def read_sheet_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the workbooks under ``folder`` into sheet rows."""
    contents_df, file_index_df = _scan(spark, folder)
    rows_df = decode_sheets(
        contents_df.selectExpr("path AS source_file", "0L AS file_idx", "content")
    )
    indexed_df = (
        rows_df.drop("file_idx")
        .withColumnRenamed("source_file", "path")
        .join(file_index_df, "path")
    )
    return indexed_df.withColumn("source_file", _path_part(0)).select(*rows_df.columns)


def as_workbooks(files: DataFrame) -> DataFrame:
    """Convert workbook files to the ``workbooks`` table schema."""
    return files.select("file_idx", _path_part(0).alias("source_file"), "content")


def as_payloads(files: DataFrame) -> DataFrame:
    """Convert feed responses stored as ``<feed>/<YYYY-MM-DD>/<file>`` to the ``rate_payloads`` table schema."""
    return files.select(
        col("file_idx").alias("payload_id"),
        _path_part(2).alias("feed"),
        to_date(_path_part(1)).alias("run_date"),
        "landed_at",
        col("content").cast("string").alias("body"),
    )


def as_run_results(files: DataFrame) -> DataFrame:
    """Convert run reports stored as ``<YYYY-MM-DD>/<file>`` to the ``run_results`` table schema."""
    return as_payloads(files).drop("feed").withColumnRenamed("payload_id", "doc_id")


# Converters for the sources that can arrive as folders of files.
FOLDER_CONVERTERS = {
    "workbooks": as_workbooks,
    "rate_payloads": as_payloads,
    "run_results": as_run_results,
}
