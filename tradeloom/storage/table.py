"""Idempotent write modes for plain partitioned Parquet tables.

Every mode is a single dynamic partition overwrite: Spark writes to a staging folder and commits partitions only after
all tasks have succeeded. A load that fails while writing leaves the table unchanged, and a load may read the partitions
that it overwrites. Concurrent loads must not write to the same partition.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    xxhash64,
)

from tradeloom.operators.joins import join_null_safe
from tradeloom.operators.ordered import keep_latest
from tradeloom.operators.skew import estimate_task_count
from tradeloom.schemas import column_names
from tradeloom.session import (
    enable_concurrent_writers,
    create_empty_dataframe,
    get_hadoop_fs_and_path,
    materialize,
    materialize_with_metrics,
    observe,
    path_exists,
)

_JOB_ID_PATTERN = re.compile(r"\w{8}(-\w{4}){3}-\w{12}")


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the SQL expression that derives it. It must have low cardinality, e.g. dates.

    With ``regroup``, rows are rebalanced by partition before writing, so that not every task writes to every partition.
    """

    column: str
    type: str
    expression: str
    regroup: bool = False

    def parse(self, value: str) -> Any:
        """Parse a partition value taken from a folder name into the column's type."""
        return {"int": int, "date": dt.date.fromisoformat, "string": str}[self.type](
            value
        )


BY_YEAR = Partitioning("year", "int", "year")

# One partition for the whole table: Spark would delete an unpartitioned table before it writes the replacement.
SINGLE_PARTITION = Partitioning("part", "string", "'all'")

# One partition per append, so that jobs can append concurrently and a retried append is idempotent.
BY_ENTRY = Partitioning("entry", "string", "entry")


def by_month(date_expr: str) -> Partitioning:
    """Partition by the calendar month of a date expression."""
    return Partitioning(
        "month_start", "date", f"trunc({date_expr}, 'month')", regroup=True
    )


def by_day(column: str) -> Partitioning:
    """Partition by a date column."""
    return Partitioning(column, "date", column, regroup=True)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and partitioning."""

    name: str
    schema: str
    partitioning: Partitioning = SINGLE_PARTITION


class WriteResult(NamedTuple):
    """The row count of a loaded batch and the partitions it affected."""

    rows: int
    partitions: list[Any]


def _anti_join_on_keys(existing_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join the file scan ``existing_df`` against ``keys_df`` without shuffling its non-key columns.

    A small key set is broadcast. A large one is joined to the existing keys only, and the result is applied to the
    scan as a bitmask with one bit per row.
    """
    keys = keys_df.columns
    (key_count,) = keys_df.select(approx_count_distinct(xxhash64(*keys))).first()
    if estimate_task_count(existing_df.sparkSession, key_count) <= 1:
        return join_null_safe(
            existing_df, broadcast(keys_df.distinct()), keys, "left_anti"
        )
    bitmask_keys = ["_file", "_word"]
    indexed_df = existing_df.selectExpr(
        "*",
        "xxhash64(_metadata.file_path) AS _file",
        "_metadata.row_index DIV 64 AS _word",
        "shiftleft(1L, int(_metadata.row_index % 64)) AS _bit",
    )
    unmatched_df = join_null_safe(
        indexed_df.select(*keys, *bitmask_keys, "_bit"),
        keys_df.distinct().hint("merge"),
        keys,
        "left_anti",
    )
    bitmasks_df = materialize(
        unmatched_df.groupBy(*bitmask_keys).agg(bit_or("_bit").alias("_kept"))
    )
    return (
        indexed_df.join(bitmasks_df, bitmask_keys, "left")
        .filter("nvl(_kept, 0) & _bit != 0")
        .select(*existing_df.columns)
    )


class Table:
    """A partitioned Parquet table. Columns that are not in its schema are dropped on write."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.path = path
        self._partitioning = spec.partitioning
        self.columns = column_names(spec.schema)
        is_derived = spec.partitioning.column not in self.columns
        self._stored_schema = (
            f"{spec.schema}, {spec.partitioning.column} {spec.partitioning.type}"
            if is_derived
            else spec.schema
        )

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return path_exists(self.spark, self.path)

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Returns an empty DataFrame if the table does not exist."""
        df = self._scan()
        if partitions is not None:
            df = df.filter(col(self._partitioning.column).isin(*partitions))
        return df.select(*self.columns)

    def partitions(self) -> list[Any]:
        """Return the sorted values of the non-empty partitions."""
        if not self.exists():
            return []
        return sorted(
            value
            for (value,) in self._scan()
            .select(self._partitioning.column)
            .distinct()
            .collect()
        )

    def versions(self) -> dict[str, str]:
        """Map each partition to the ID of the job that wrote it.

        Spark includes the job ID in every file name, so this only needs a file listing.
        """
        fs, partition_glob = get_hadoop_fs_and_path(
            self.spark, f"{self.path}/{self._partitioning.column}=*"
        )
        data_file_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            "part-*"
        )
        versions = {}
        for folder in (
            status.getPath() for status in fs.globStatus(partition_glob) or ()
        ):
            if data_files := fs.listStatus(folder, data_file_filter):
                versions[folder.getName().partition("=")[2]] = _JOB_ID_PATTERN.search(
                    data_files[0].getPath().getName()
                )[0]
        return versions

    def replace_partitions(self, batch_df: DataFrame) -> WriteResult:
        """Overwrite only the partitions present in ``batch_df``. An empty batch is a no-op."""
        observed_df, observation = observe(
            self._with_partition(batch_df), **self._metrics()
        )
        enable_concurrent_writers(observed_df.sparkSession)
        writer = observed_df.write.partitionBy(self._partitioning.column).option(
            "compression", "zstd"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )
        return WriteResult(**observation.get)

    def replace(
        self, df: DataFrame, partitions: Collection[Any] | None = None
    ) -> WriteResult:
        """Overwrite the whole table or the given partitions. Those missing from ``df`` are truncated after the write."""
        target_partitions = (
            [*map(self._partitioning.parse, self.versions())]
            if partitions is None
            else partitions
        )
        result = self.replace_partitions(df)
        for value in set(target_partitions).difference(result.partitions):
            empty_df = self._empty().drop(self._partitioning.column)
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self._partitioning.column}={value}"
            )
        return result

    def append(self, batch_df: DataFrame, entry_id: str | None = None) -> WriteResult:
        """Append rows to a table partitioned by entry. Reusing an ``entry_id`` overwrites its rows."""
        return self.replace_partitions(
            batch_df.withColumn(BY_ENTRY.column, lit(entry_id or uuid.uuid4().hex))
        )

    def new_partitions(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows of ``batch_df`` whose partition has no data in the table yet."""
        return batch_df.filter(
            ~expr(self._partitioning.expression).isin(*self.partitions())
        )

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_stats: WriteResult | None = None,
    ) -> WriteResult:
        """Overwrite the partitions affected by ``batch_df`` with ``merge_fn(existing rows, batch_df)``.

        Other partitions are neither read nor written. The batch is materialized to find its partitions, unless the
        caller has already done so and passes ``batch_stats``.
        """
        self._finish_interrupted_swap()
        if batch_stats is None:
            batch_df, metrics = materialize_with_metrics(batch_df, **self._metrics())
            batch_stats = WriteResult(**metrics)
        if batch_stats.rows:
            self.replace_partitions(
                merge_fn(self.read(batch_stats.partitions), batch_df)
            )
        return batch_stats

    def upsert(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        batch_stats: WriteResult | None = None,
    ) -> WriteResult:
        """Delete the existing rows whose key appears in ``batch_df``, then insert the whole batch.

        Key comparison is null-safe. A key must determine its partition.
        """

        def delete_and_insert(
            existing_df: DataFrame, updates_df: DataFrame
        ) -> DataFrame:
            return (
                _anti_join_on_keys(existing_df, updates_df.select(*keys)).unionByName(
                    updates_df
                )
                if self.exists()
                else updates_df
            )

        return self.merge(
            batch_df.select(*self.columns), delete_and_insert, batch_stats
        )

    def upsert_newer(
        self,
        batch_df: DataFrame,
        keys: Sequence[str],
        version_cols: Sequence[str],
        batch_stats: WriteResult | None = None,
    ) -> WriteResult:
        """Upsert ``batch_df``, keeping the existing or incoming rows with the highest ``version_cols`` for each key.

        Existing rows win ties, so batches can arrive out of order or be replayed.
        """

        def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            combined_df = existing_df.withColumn("_stored", lit(True)).unionByName(
                updates_df.withColumn("_stored", lit(False))
            )
            return keep_latest(combined_df, keys, [*version_cols, "_stored"])

        return self.merge(batch_df.select(*self.columns), merge_latest, batch_stats)

    def _finish_interrupted_swap(self) -> None:
        """Recover fully staged partitions from a job that was killed after deleting their old folders.

        Otherwise a merge would treat those partitions as empty and lose any rows that are not in its batch.
        """
        fs, success_glob = get_hadoop_fs_and_path(
            self.spark, f"{self.path}/.spark-staging-*/_SUCCESS"
        )
        for marker in fs.globStatus(success_glob) or ():
            for status in fs.listStatus(marker.getPath().getParent()):
                _, target = get_hadoop_fs_and_path(
                    self.spark, f"{self.path}/{status.getPath().getName()}"
                )
                if (
                    status.isDirectory()
                    and not fs.exists(target)
                    and not fs.rename(status.getPath(), target)
                ):
                    raise OSError(f"cannot restore {target}")

    def _scan(self) -> DataFrame:
        return (
            self.spark.read.schema(self._stored_schema).parquet(self.path)
            if self.exists()
            else self._empty()
        )

    def _empty(self) -> DataFrame:
        return create_empty_dataframe(self.spark, self._stored_schema)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        column = self._partitioning.column
        expression = self._partitioning.expression
        output_df = df.selectExpr(
            *(name for name in self.columns if name != column),
            f"{expression} AS {column}",
        )
        return (
            output_df.hint("rebalance", column)
            if self._partitioning.regroup
            else output_df
        )

    def _metrics(self) -> dict[str, Column]:
        return {
            "rows": expr("count(*)"),
            "partitions": expr(
                f"sort_array(collect_set({self._partitioning.expression}))"
            ),
        }
