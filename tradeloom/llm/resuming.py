"""Stage checkpointing for long-running jobs, so that an interrupted job can resume."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tradeloom.session import get_hadoop_fs_and_path


def compute_table_version(
    spark: SparkSession, table_path: str, parameters: object
) -> str:
    """Return a fingerprint of ``repr(parameters)`` and the paths, sizes and modification times of a table's files.

    No file is opened, and the listing is aggregated in Spark.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(table_path)
    )
    (listing_hash,) = files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    return hashlib.sha256(repr((listing_hash, parameters)).encode()).hexdigest()[:16]


def read_or_compute(
    spark: SparkSession, path: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table at ``path``, computing and writing it first if it does not exist.

    Output goes to a hidden staging directory that is then renamed, so an existing table is always complete. Concurrent
    writers are not supported.
    """
    fs, target_path = get_hadoop_fs_and_path(spark, path)
    if not fs.exists(target_path):
        staging_dir = f"{path.rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
        _, staging_path = get_hadoop_fs_and_path(spark, staging_dir)
        try:
            compute().write.parquet(staging_dir)
            if fs.exists(target_path) or not fs.rename(staging_path, target_path):
                raise RuntimeError(f"another job wrote {path}")
        finally:
            fs.delete(staging_path, True)
    return spark.read.parquet(path)
