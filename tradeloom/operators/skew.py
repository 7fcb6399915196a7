"""Skew detection: find hot keys whose groups are too large for one task.

A window, exact median or shuffle join processes each group in a single task, so operators sample the key columns first.
Regular groups then use the standard single-shuffle plan, and only hot groups incur the cost of being split into slices.
Sampling affects only the execution plan, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, xxhash64

SLICE_ROWS_SETTING = "spark.tradeloom.sliceRows"
DEFAULT_SLICE_ROWS = 250_000

TASK_ROWS_SETTING = "spark.tradeloom.taskRows"
DEFAULT_TASK_ROWS = 250_000

_SAMPLES_PER_SLICE = 50

# Spark's default number of shuffle partitions. With fewer, the per-partition threshold would miss even very hot keys.
_MIN_TASKS = 200

Transform = Callable[[DataFrame], DataFrame]


def slice_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not worth splitting."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate how many tasks are needed to sort or aggregate ``row_count`` rows in memory."""
    return math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the number of partitions with the estimated ``row_count``.

    AQE does not do this: it only coalesces the session's shuffle partitions, based on compressed size.
    """
    spark = df.sparkSession
    if (num_tasks := estimate_task_count(spark, row_count)) <= 1:
        return df.repartition(*keys)
    return df.repartition(max(num_tasks, spark.sparkContext.defaultParallelism), *keys)


@dataclass(frozen=True)
class HotKeys:
    """The hashes of the hot values of the ``keys`` columns, and the total number of slices their rows need.

    The result also applies to any DataFrame filtered or aggregated from the sampled one, and to any grouping that
    includes ``keys``. ``row_count`` estimates the total rows in the sampled DataFrame, hot or not.
    """

    keys: tuple[str, ...]
    hashes: tuple[int, ...]
    slices: int
    row_count: int = 0

    @property
    def found(self) -> bool:
        """Whether any group is hot."""
        return self.slices > 0

    @property
    def is_hot(self) -> Column:
        """A predicate matching rows with a hot key. Only valid if ``found`` is true."""
        return expr(
            f"xxhash64({', '.join(self.keys)}) IN ({', '.join(map(str, self.hashes))})"
        )

    def route(
        self, df: DataFrame, transform_regular: Transform, transform_hot: Transform
    ) -> DataFrame:
        """Apply ``transform_regular`` to regular groups and ``transform_hot`` to hot ones, and union the results."""
        if not self.found:
            return transform_regular(df)
        return transform_regular(df.filter(~self.is_hot)).unionByName(
            transform_hot(df.filter(self.is_hot))
        )


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Sample ``df`` for values of ``keys`` that exceed the slice size. Reads only the key and filter columns.

    The slice size is the average row count per task, and at least :func:`slice_rows`. There are therefore fewer hot
    keys than tasks, regardless of input size.
    """
    spark = df.sparkSession
    num_tasks = max(_MIN_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    min_samples = min(slice_rows(spark), _SAMPLES_PER_SLICE)
    fraction = min_samples / slice_rows(spark)
    sample_df = df.select(*keys).sample(fraction=fraction, seed=0)
    counts = dict(
        sample_df.rollup(xxhash64(*keys))
        .count()
        .orderBy(desc("count"))
        .take(num_tasks + 1)
    )
    sample_size = counts.pop(None, 0)
    threshold = max(min_samples, sample_size / num_tasks)
    hot_counts = {
        key_hash: count for key_hash, count in counts.items() if count > threshold
    }
    return HotKeys(
        tuple(keys),
        tuple(hot_counts),
        math.ceil(sum(hot_counts.values()) / threshold),
        round(sample_size / fraction),
    )


def apply_with_single_shuffle(
    df: DataFrame, keys: Sequence[str], transform: Transform
) -> DataFrame:
    """Run a chain of aggregations and windows with a single shuffle. Every grouping must include ``keys``.

    Hot groups are not pre-partitioned. They shuffle once per step instead, each time after a partial aggregation.
    """
    hot = find_hot_keys(df, keys)
    return hot.route(
        df,
        lambda regular_df: transform(
            repartition_by_keys(regular_df, keys, hot.row_count)
        ),
        transform,
    )
