"""Batch and streaming readers for input tables stored in one folder as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.schemas import INPUT_TABLES, column_names
from tradeloom.session import path_exists
from tradeloom.sources.folders import FOLDER_CONVERTERS, stream_files

# The only warehouse table whose files are never rewritten. A stream would treat rewritten rows as new ones.
_APPEND_ONLY_TABLE = "etl_log"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, which may be one file or a folder of files, with its declared schema.

    ``data_dir`` may also be a warehouse, where the table's folder has no suffix.
    """
    candidates = [f"{data_dir}/{name}.parquet", f"{data_dir}/{name}"]
    path = next(
        (path for path in candidates if path_exists(spark, path)), candidates[0]
    )
    return (
        spark.read.schema(INPUT_TABLES[name])
        .parquet(path)
        .selectExpr(*column_names(INPUT_TABLES[name]))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a source as a stream, processing each file once on arrival regardless of its age.

    Reads the table ``<name>.parquet``, falling back to the folder ``<name>``: a landing folder of payloads, workbooks
    or run reports, or a warehouse's audit log. Raises :class:`FileNotFoundError` if neither exists.
    """
    reader = spark.readStream.schema(INPUT_TABLES[name])
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")
    folder = f"{data_dir}/{name}"
    if path_exists(spark, f"{folder}.parquet"):
        # The file source treats a plain path as a folder. A glob pattern also matches a single file.
        return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    if name in FOLDER_CONVERTERS and path_exists(spark, folder):
        return FOLDER_CONVERTERS[name](stream_files(spark, folder, files_per_batch))
    if name == _APPEND_ONLY_TABLE and path_exists(spark, folder):
        return reader.option("recursiveFileLookup", True).parquet(folder)
    raise FileNotFoundError(f"{data_dir} has no source {name} that a stream can follow")
