"""Readers for source data awaiting ingestion in the landing zone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tradeloom.schemas import INPUT_TABLES
from tradeloom.session import materialize, path_exists
from tradeloom.sources.folders import (
    as_payloads,
    as_run_results,
    read_files,
    read_sheet_folder,
)
from tradeloom.sources.lists import read_csv
from tradeloom.sources.sheets import extract_sheet_rows
from tradeloom.sources.tables import read_table


@dataclass(frozen=True)
class LandingZone:
    """A folder holding each source as a ``<name>.parquet`` table or, as a fallback, a ``<name>`` folder of files."""

    spark: SparkSession
    root: str

    def rate_payloads(self) -> DataFrame:
        """Read the rate feed responses."""
        return self._read(
            "rate_payloads", lambda folder: as_payloads(read_files(self.spark, folder))
        )

    def run_results(self) -> DataFrame:
        """Read the model run reports."""
        return self._read(
            "run_results", lambda folder: as_run_results(read_files(self.spark, folder))
        )

    def source_pages(self) -> DataFrame:
        """Read the fetched web pages. They always arrive as a table, since a raw file would not include its URL."""
        return read_table(self.spark, self.root, "source_pages")

    def hand_kept_list(self, name: str) -> DataFrame:
        """Read a manually maintained reference table: ``country`` or ``country_alias``."""
        return self._read(
            name, lambda folder: read_csv(self.spark, folder, INPUT_TABLES[name])
        )

    def workbook_sheets(self) -> DataFrame:
        """Read the trade reports in ``workbooks`` into sheet rows, decoding each file once."""
        if self._has_table("workbooks"):
            return materialize(
                extract_sheet_rows(read_table(self.spark, self.root, "workbooks"))
            )
        return materialize(read_sheet_folder(self.spark, f"{self.root}/workbooks"))

    def trade_sheets(self) -> DataFrame:
        """Read the trade report rows from ``trade_sheet_rows``, falling back to decoding the workbooks."""
        if self._has_table("trade_sheet_rows"):
            return read_table(self.spark, self.root, "trade_sheet_rows")
        return self.workbook_sheets()

    def dictionary_sheets(self, year: int) -> DataFrame:
        """Read the dictionary sheet rows. Files in ``dict_workbooks`` carry no year, so they are assigned ``year``."""
        if self._has_table("dict_sheet_rows"):
            return read_table(self.spark, self.root, "dict_sheet_rows")
        return materialize(
            read_sheet_folder(self.spark, f"{self.root}/dict_workbooks").withColumn(
                "year", lit(year)
            )
        )

    def holds(self, *names: str) -> bool:
        """Return whether any of the named sources exists as a table or a folder."""
        return any(
            self._has_table(name) or path_exists(self.spark, f"{self.root}/{name}")
            for name in names
        )

    def _has_table(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.root}/{name}.parquet")

    def _read(self, name: str, read_folder: Callable[[str], DataFrame]) -> DataFrame:
        return (
            read_table(self.spark, self.root, name)
            if self._has_table(name)
            else read_folder(f"{self.root}/{name}")
        )
