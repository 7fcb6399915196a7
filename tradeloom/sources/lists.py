"""CSV reader for manually maintained reference tables exported from spreadsheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read semicolon-delimited UTF-8 files with a header, quotes escaped by doubling, and an optional BOM.

    Only empty fields are null, so ``NA`` is preserved as a country code. A malformed line or a header that does not
    match ``schema`` fails the read. The line ending (CRLF or LF) is detected from the header and must be the same in
    all files. Line breaks inside quoted values are preserved.
    """
    header = spark.read.text(path, lineSep="\n").first()
    line_sep = "\r\n" if header and header.value.endswith("\r") else "\n"
    return spark.read.csv(
        path,
        schema=schema,
        sep=";",
        escape='"',
        header=True,
        enforceSchema=False,
        multiLine=True,
        lineSep=line_sep,
        mode="FAILFAST",
        unescapedQuoteHandling="RAISE_ERROR",
    )
