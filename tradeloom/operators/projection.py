"""Helpers for adding expensive columns or an all-null row to a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_evaluated(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst inlines a column's expression into every filter that references it, which would parse a page or document
    several times. It does not inline through a generator, so the columns are emitted by a single-row generator.
    """
    return df.select(
        "*",
        inline_outer(
            array(struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def append_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row, so that a grouped report still emits its fixed rows for empty input."""
    return df.unionByName(
        df.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )
