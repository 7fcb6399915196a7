"""Order-dependent operators for groups of any size: previous value, running totals and global row numbers.

A hot group is range-partitioned into contiguous slices of its sort order. The window runs within each slice, each slice
is aggregated to one row, and a second window over those aggregates computes the carryover from preceding slices.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    last,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tradeloom.operators.joins import join_null_safe
from tradeloom.operators.skew import HotKeys, find_hot_keys, repartition_by_keys
from tradeloom.session import checkpoint, materialize

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def _partition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition rows and add their partition id. Even duplicate rows can be spread across partitions.

    A row id breaks ties between duplicates. Sorting first keeps the ids deterministic across task retries.
    """
    indexed_df = df.sortWithinPartitions(*order_by, *df.columns).withColumn(
        "_copy", monotonically_increasing_id()
    )
    count_arg = [] if num_slices is None else [num_slices]
    return (
        indexed_df.repartitionByRange(*count_arg, *order_by, "_copy")
        .withColumn(_SLICE_COLUMN, spark_partition_id())
        .drop("_copy")
    )


def _repartition_by_slice(sliced_df: DataFrame, hot: HotKeys) -> DataFrame:
    """Give each slice its own partition. AQE measures bytes and would coalesce slices that compress well."""
    return sliced_df.repartitionById(hot.slices, _SLICE_COLUMN)


def _join_slice_carryover(
    sliced_df: DataFrame,
    summaries: DataFrame,
    keys: Sequence[str],
    window_exprs: Mapping[str, Column],
) -> DataFrame:
    """Evaluate ``window_exprs`` over the slice summaries and join the results to groups that span multiple slices.

    Only the first and last group of a slice can cross its boundaries, so the broadcast has at most two rows per slice.
    """
    spans_slices = F.count("*").over(Window.partitionBy(*keys)) > 1
    carryover = (
        summaries.withColumns({**window_exprs, "_spans": spans_slices})
        .filter("_spans")
        .select(*keys, _SLICE_COLUMN, *window_exprs)
    )
    return join_null_safe(
        sliced_df, broadcast(carryover), [*keys, _SLICE_COLUMN], "left"
    )


def _place(df: DataFrame, keys: Sequence[str], together: Sequence[str]) -> Column:
    """Return a partitioning hash that co-locates groups with equal ``together`` values, unless those values are hot."""
    if not together:
        return xxhash64(*keys)
    hot = find_hot_keys(df, together)
    colocation_hash = xxhash64(*together)
    return (
        when(hot.is_hot, xxhash64(*keys)).otherwise(colocation_hash)
        if hot.found
        else colocation_hash
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_column: str,
    hot: HotKeys | None = None,
    together: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_column`` with the last non-null ``value`` among the preceding rows of the group.

    Rows are sorted by ``order_by``, ascending with nulls first. A struct is never null, so passing one as ``value``
    is equivalent to ``lag``. Pass ``hot`` if the keys are cheaper to sample upstream of ``df``.
    Groups that share the ``together`` keys are co-located in one task, so their repeated values compress in the shuffle.
    """
    hot = hot or find_hot_keys(df, keys)

    def get_previous(
        column: Column | str, partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last(column, ignorenulls=True).over(window)

    def transform_regular(regular_df: DataFrame) -> DataFrame:
        partitioned_df = repartition_by_keys(
            regular_df.withColumn(_POSITION_COLUMN, _place(regular_df, keys, together)),
            [_POSITION_COLUMN],
            hot.row_count,
        )
        return partitioned_df.withColumn(
            output_column, get_previous(value, [*keys, _POSITION_COLUMN], order_by)
        ).drop(_POSITION_COLUMN)

    def transform_hot(hot_df: DataFrame) -> DataFrame:
        sliced_df = materialize(
            _partition_by_range(hot_df, [*keys, *order_by], hot.slices)
        )
        last_value = max_by(value, when(value.isNotNull(), struct(*order_by)))
        summaries = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
            last_value.alias("_closing")
        )
        windowed_df = _repartition_by_slice(sliced_df, hot).withColumn(
            output_column, get_previous(value, [*keys, _SLICE_COLUMN], order_by)
        )
        joined_df = _join_slice_carryover(
            windowed_df,
            summaries,
            keys,
            {"_carried": get_previous("_closing", keys, [_SLICE_COLUMN])},
        )
        return joined_df.select(
            *hot_df.columns, coalesce(output_column, "_carried").alias(output_column)
        )

    return hot.route(df, transform_regular, transform_hot)


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add ``<measure>_so_far``, the running sum including the current row, and ``<measure>_total``, the group sum.

    Rows are sorted by ``order_by``, ascending with nulls first. Measures must not be null.
    """
    hot = hot or find_hot_keys(df, keys)
    measure_by_output = {
        f"{measure}_{suffix}": measure
        for measure in measures
        for suffix in ("so_far", "total")
    }

    def build_totals(
        partition_keys: Sequence[str], sort_keys: Sequence[str]
    ) -> dict[str, Column]:
        running_window = (
            Window.partitionBy(*partition_keys)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return dict(
            zip(
                measure_by_output,
                (
                    F.sum(measure).over(window)
                    for measure in measures
                    for window in (running_window, full_window)
                ),
            )
        )

    def transform_regular(regular_df: DataFrame) -> DataFrame:
        return regular_df.withColumns(build_totals(keys, order_by))

    def transform_hot(hot_df: DataFrame) -> DataFrame:
        sliced_df = materialize(
            _partition_by_range(hot_df, [*keys, *order_by], hot.slices)
        )
        slice_sums = sliced_df.groupBy(*keys, _SLICE_COLUMN).agg(
            *(F.sum(measure).alias(measure) for measure in measures)
        )
        offsets = {
            f"_{name}": total - col(measure_by_output[name])
            for name, total in build_totals(keys, [_SLICE_COLUMN]).items()
        }
        windowed_df = _repartition_by_slice(sliced_df, hot).withColumns(
            build_totals([*keys, _SLICE_COLUMN], order_by)
        )
        joined_df = _join_slice_carryover(windowed_df, slice_sums, keys, offsets)
        return joined_df.selectExpr(
            *hot_df.columns,
            *(f"{name} + coalesce(_{name}, 0) AS {name}" for name in measure_by_output),
        )

    return hot.route(df, transform_regular, transform_hot)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, after: int = 0
) -> DataFrame:
    """Number all rows from ``after + 1`` in the given order, without shuffling them to a single partition.

    The output partitions follow the same order, so written files are sorted when read in filename order. Only
    the row count of each partition is collected to the driver.
    """
    indexed_df = checkpoint(
        _partition_by_range(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(
            output_column, monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
    )
    slice_sizes = dict(indexed_df.groupBy(_SLICE_COLUMN).count().collect())
    offsets = itertools.accumulate(
        (slice_sizes.get(index, 0) for index in range(max(slice_sizes, default=0))),
        initial=after + 1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{_SLICE_COLUMN}]"
    )
    return indexed_df.withColumn(
        output_column, col(output_column) + expr(offset_sql)
    ).drop(_SLICE_COLUMN)


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in every map task before the shuffle, so a hot group shuffles only a few rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(f"rank <= {count}")


def keep_latest(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Keep all rows of each group's latest version (nulls lowest). Older versions are pruned before the shuffle."""
    newest_first = Window.partitionBy(*keys).orderBy(
        *(desc(column) for column in version_columns)
    )
    return (
        df.withColumn("_age", F.rank().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )
