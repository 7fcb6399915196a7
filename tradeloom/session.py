"""Spark session configuration and shared scratch storage for truncating DataFrame lineage."""

from __future__ import annotations

import atexit
import contextlib
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    MAX_CONCURRENT_WRITERS_KEY: "4",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Write row counts are reported through this queue, so task events on a large cluster must not overflow it.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_tables_in_scope: ContextVar[list[str]] = ContextVar("scratch tables")


def build_session(
    app_name: str = "tradeloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Allow a task to write to multiple partitions concurrently, avoiding Spark's default sort and spill.

    The setting is not restored, because a write planned with it enabled would fail if executed with it disabled.
    """
    if spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0":
        spark.conf.set(
            MAX_CONCURRENT_WRITERS_KEY, RECOMMENDED_SETTINGS[MAX_CONCURRENT_WRITERS_KEY]
        )


def to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Convert a small collection of rows to an Arrow table with the types that Spark uses for ``schema``."""
    return pa.Table.from_struct_array(
        pa.array(list(rows), pa.struct(to_arrow_schema(StructType.fromDDL(schema))))
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. fitted coefficients) via Arrow, so that no Python worker is needed."""
    return spark.createDataFrame(
        to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def create_empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists. Supports any file system that the session can read."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read a small file (a few kilobytes) into memory."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(path)
    with contextlib.closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_small_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file (a few kilobytes), overwriting any existing file."""
    file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
    with contextlib.closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(content)


def create_small_file_atomically(
    spark: SparkSession, path: str, content: bytes
) -> None:
    """Write a new file to a hidden temporary path and rename it, so that readers never see a partial write."""
    parent_dir, _, file_name = path.rpartition("/")
    write_small_file(spark, f"{parent_dir}/_{file_name}", content)
    file_system, temp_path = get_hadoop_fs_and_path(spark, f"{parent_dir}/_{file_name}")
    if not file_system.rename(temp_path, get_hadoop_fs_and_path(spark, path)[1]):
        raise OSError(f"cannot create {path}")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the directory for intermediate data that is shared by all executors.

    On a cluster, ``spark.checkpoint.dir`` must be set. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tradeloom-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/tradeloom-{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the scratch directory, preserving partitioning and row order within each partition."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, so that it is computed only once.

    The result survives executor loss, supports column pruning, and gives the planner an accurate size for broadcast
    join decisions.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.mode("errorifexists").parquet(path)
    _tables_in_scope.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`materialize` created in this scope. Nothing else is deleted."""
    created_paths: list[str] = []
    token = _tables_in_scope.set(created_paths)
    try:
        yield
    finally:
        _tables_in_scope.reset(token)
        for path in created_paths:
            file_system, hadoop_path = get_hadoop_fs_and_path(spark, path)
            file_system.delete(hadoop_path, True)


def observe(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the next write of ``rows``, without an extra Spark job."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the aggregate ``metrics`` observed during the write."""
    observed_df, observation = observe(rows, **metrics)
    return materialize(observed_df), observation.get


def run_concurrently[T](
    spark: SparkSession, actions: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently and return their results. If one fails, the others still finish."""
    with_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, with_session(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextlib.contextmanager
def meanwhile(spark: SparkSession, action: Callable[[], object]) -> Iterator[None]:
    """Run ``action`` in a background thread while the block runs. On exit, wait for it and propagate its exception."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            copy_context().run, inheritable_thread_target(spark)(action)
        )
        yield
    future.result()
