"""Skew-aware equi-joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tradeloom.operators.skew import (
    find_hot_keys,
    repartition_by_keys,
    estimate_task_count,
)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_aggregated(
    df: DataFrame, aggregated_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame that was aggregated by the same ``keys``.

    Spark broadcasts the aggregate if it is small at runtime. Otherwise its skew join splits hot keys across tasks, but
    only if both sides come directly from a shuffle. An aggregate on the join keys does not, so it is rebalanced first.
    """
    return df.join(aggregated_df.hint("rebalance"), list(keys), how)


def _fits_broadcast_threshold(stored_df: DataFrame) -> bool:
    threshold = (
        stored_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(stored_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sampled: DataFrame | None = None,
    dealt_by: Sequence[str] = (),
) -> DataFrame:
    """Inner or left join to a stored ``lookup_df``, salting hot keys unless its files are small enough to broadcast.

    The salt is a hash of the partition id and the ``dealt_by`` columns (all columns by default), and lookup rows with
    hot keys are replicated for each salt value. Spark's own skew join measures bytes, so it misses keys with many
    narrow rows that compress well. Pass ``sampled`` if the keys are cheaper to read upstream of ``df``.
    """
    if _fits_broadcast_threshold(lookup_df):
        return df.join(lookup_df, list(keys), how)
    hot = find_hot_keys(sampled or df, keys)

    def join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        is_large = estimate_task_count(df.sparkSession, hot.row_count) > 1
        return (
            repartition_by_keys(left, on, hot.row_count) if is_large else left
        ).join(right, on, how)

    if not hot.found:
        return join(df, lookup_df, list(keys))
    salt = pmod(
        xxhash64(*(dealt_by or df.columns), spark_partition_id()), lit(hot.slices)
    ).cast("int")
    salted_df = df.withColumn("_salt", when(hot.is_hot, salt).otherwise(0))
    salt_values = sequence(lit(0), when(hot.is_hot, hot.slices - 1).otherwise(0))
    return join(
        salted_df, lookup_df.withColumn("_salt", explode(salt_values)), [*keys, "_salt"]
    ).drop("_salt")
