"""Decode workbooks into DataFrames of ordered sheet rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    count,
    expr,
    get,
    nullifzero,
    posexplode_outer,
)

from tradeloom.operators.joins import join_aggregated
from tradeloom.schemas import SHEET_ROWS
from tradeloom.session import materialize
from tradeloom.sources import xlsx

# A file linked twice is downloaded twice under the same name, so the name alone is not a unique key.
FILE_KEY_COLUMNS = ["source_file", "file_idx"]

# Pickle the decoder by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)


def decode_sheets(workbooks_df: DataFrame) -> DataFrame:
    """Decode each workbook's first sheet into rows of cells. An unreadable file yields one row with an ``error``."""
    return workbooks_df.select(*FILE_KEY_COLUMNS, "content").mapInArrow(
        xlsx.decode_batches, SHEET_ROWS
    )


def extract_sheet_rows(workbooks_df: DataFrame) -> DataFrame:
    """Rebalance a table of workbooks across tasks, then apply :func:`decode_sheets`.

    One row group may hold thousands of workbooks, and decoding costs far more than shuffling the compressed files.
    """
    return decode_sheets(
        workbooks_df.select(*FILE_KEY_COLUMNS, "content").hint("rebalance", "file_idx")
    )


def explode_sheet_cells(rows_df: DataFrame) -> DataFrame:
    """Return one row per non-null cell, plus one row at position (-1, -1) per unreadable file."""
    return (
        rows_df.select("*", posexplode_outer("cells").alias("col_idx", "value"))
        .filter("value IS NOT NULL OR error IS NOT NULL")
        .selectExpr(
            "file_idx",
            "source_file",
            "if(error IS NULL, row_idx, -1) AS row_idx",
            "coalesce(col_idx, -1) AS col_idx",
            "value",
            "error IS NULL AS readable",
        )
    )


def find_unreadable_files(rows_df: DataFrame) -> DataFrame:
    """Return the file key and ``error`` of every row that has an error."""
    return rows_df.filter("error IS NOT NULL").select(*FILE_KEY_COLUMNS, "error")


def filter_readable_rows(rows_df: DataFrame) -> DataFrame:
    """Drop all rows of unreadable files. Their keys are materialized first so that a small set avoids a shuffle."""
    return rows_df.join(
        materialize(
            find_unreadable_files(rows_df).select(*FILE_KEY_COLUMNS).distinct()
        ),
        FILE_KEY_COLUMNS,
        "left_anti",
    )


def union_by_header(
    rows_df: DataFrame, label_col: str, headers: Mapping[str, str]
) -> DataFrame:
    """Union sheets with different layouts, matching columns by the header text in row 0.

    Cell 0 becomes ``label_col`` regardless of its header. ``headers`` maps the other output columns to exact header
    texts. The leftmost match is used, and a column is null for sheets that lack it.
    """
    headers_after_label = expr("slice(cells, 2, greatest(size(cells), 0))")
    positions = (
        F.max(array_position(headers_after_label, header)).alias(name)
        for name, header in headers.items()
    )
    layouts_df = (
        rows_df.filter("row_idx = 0 OR error IS NOT NULL")
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(count("error").alias("errors"), *positions)
    )
    return (
        join_aggregated(
            rows_df.filter("row_idx > 0"), layouts_df, FILE_KEY_COLUMNS, "left"
        )
        .filter("errors IS NULL OR errors = 0")
        .select(
            *FILE_KEY_COLUMNS,
            "row_idx",
            get("cells", 0).alias(label_col),
            *(
                get("cells", nullifzero(name).cast("int")).alias(name)
                for name in headers
            ),
        )
    )
