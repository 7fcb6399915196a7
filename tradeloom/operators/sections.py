"""Operators for ordered sheets in which a section header applies to the detail rows below it.

Sheets are split into blocks of consecutive row numbers. A job aggregates each block to a summary, uses the summaries
to find the header in effect at the start of each block, and then forward-fills headers within each block. No window
partition is larger than one block, regardless of sheet length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, expr, last, lit

from tradeloom.functions.text import section_header
from tradeloom.operators.skew import repartition_by_keys, slice_rows
from tradeloom.session import materialize


def with_blocks(df: DataFrame, label_column: str) -> DataFrame:
    """Add each row's ``block`` and, if ``label_column`` starts a section, the trimmed ``header``."""
    block = expr(f"row_idx DIV {slice_rows(df.sparkSession)}")
    return df.withColumns({"block": block, "header": section_header(label_column)})


def last_header() -> Column:
    """Return an aggregate for a block's last header as ``struct<row_idx, header>``; null if the block has none."""
    return expr("max(struct(row_idx, header)) FILTER (WHERE header IS NOT NULL)")


def with_open_headers(
    blocks: DataFrame, sheet_rows: DataFrame, sheet_keys: Sequence[str]
) -> DataFrame:
    """Replace each block's ``open_row`` index with ``open_header``, the header at that row of its sheet.

    Only the later blocks of a long sheet have one, so the lookup is small. If none do, ``sheet_rows`` is not read.
    """
    join_keys = [*sheet_keys, "open_row"]
    header_positions = blocks.filter("open_row IS NOT NULL").select(*join_keys)
    if header_positions.isEmpty():
        return blocks.withColumn("open_header", lit(None).cast("string")).drop(
            "open_row"
        )
    header_rows = sheet_rows.withColumnRenamed("row_idx", "open_row").join(
        broadcast(header_positions), join_keys, "left_semi"
    )
    headers = header_rows.groupBy(*join_keys).agg(F.max("header").alias("open_header"))
    return materialize(
        blocks.join(broadcast(headers), join_keys, "left").drop("open_row")
    )


def forward_fill_sections(
    df: DataFrame,
    blocks: DataFrame,
    sheet_keys: Sequence[str],
    predicate: Column,
    row_count: int | None = None,
) -> DataFrame:
    """Filter rows by ``predicate`` and add ``section``, the last header at or above each row.

    ``blocks`` has one row per sheet and ``block``, with the ``open_header`` in effect at its start. The inner join adds
    its other columns and drops rows with no matching block. Pass ``row_count`` to avoid counting ``df``.
    """
    block_keys = [*sheet_keys, "block"]
    window = (
        Window.partitionBy(*block_keys)
        .orderBy("row_idx")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    section = coalesce(last("header", ignorenulls=True).over(window), "open_header")
    partitioned_df = repartition_by_keys(
        df, block_keys, df.count() if row_count is None else row_count
    )
    return (
        partitioned_df.join(blocks, block_keys)
        .filter(predicate)
        .withColumn("section", section)
    )
