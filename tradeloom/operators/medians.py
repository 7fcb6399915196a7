"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, percentile, when

from tradeloom.operators.ordered import with_running_totals
from tradeloom.operators.skew import HotKeys, find_hot_keys


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    weight: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row per group with the median of each double column in ``measures``.

    Nulls are ignored, and an even count gives the mean of the two middle values. ``weight`` names a column of row
    frequencies. Spark's percentile holds a group's values in one task's memory, so for hot groups the median is
    computed from cumulative counts of the distinct values instead.
    """
    hot = hot or find_hot_keys(df, keys)
    frequency = col(weight) if weight else lit(1)

    def transform_regular(regular_df: DataFrame) -> DataFrame:
        return regular_df.groupBy(*keys).agg(
            *(percentile(name, 0.5, frequency).alias(name) for name in measures)
        )

    def transform_hot(hot_df: DataFrame) -> DataFrame:
        value_counts = (
            hot_df.withColumn("_copies", frequency)
            .unpivot([*keys, "_copies"], list(measures), "_measure", "_value")
            .groupBy(*keys, "_measure", "_value")
            .agg(expr("sum(if(_value IS NULL, 0, _copies)) AS copies"))
        )
        ranked = with_running_totals(
            value_counts, [*keys, "_measure"], ["_value"], ["copies"], hot
        )
        middle_values = ranked.filter(
            "2 * copies_so_far >= copies_total AND 2 * (copies_so_far - copies) <= copies_total"
        )
        return middle_values.groupBy(*keys).agg(
            *(
                avg(when(col("_measure") == name, col("_value"))).alias(name)
                for name in measures
            )
        )

    return hot.route(df, transform_regular, transform_hot)
