"""Table specs for the raw, staging and mart layers, and the warehouse that stores the tables."""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tradeloom import schemas
from tradeloom.session import new_scratch_path, run_concurrently
from tradeloom.sources.tables import read_table
from tradeloom.storage.table import BY_YEAR, Table, TableSpec, by_month

COUNTRY = TableSpec("country", schemas.COUNTRY)
COUNTRY_ALIAS = TableSpec("country_alias", schemas.COUNTRY_ALIAS)

# With one rate per currency per day, daily partitions would be too small. Replacing a day rewrites its month.
FX_DAILY = TableSpec("fx_daily", schemas.FX_DAILY, by_month("date"))
TRADE_RAW = TableSpec("trade_raw", schemas.TRADE_RAW, BY_YEAR)
PRODUCT_DICT_RAW = TableSpec("product_dict_raw", schemas.PRODUCT_DICT_RAW, BY_YEAR)
RAW_TABLES = (FX_DAILY, TRADE_RAW, PRODUCT_DICT_RAW)

INFLATION_MONTHLY = TableSpec("inflation_monthly", schemas.INFLATION_MONTHLY)
POLICY_RATE_DAILY = TableSpec("policy_rate_daily", schemas.POLICY_RATE_DAILY)

TRADE_COUNTRY_MONTHLY = TableSpec(
    "trade_country_monthly", schemas.TRADE_COUNTRY_MONTHLY, BY_YEAR
)
TRADE_PRODUCT_MONTHLY = TableSpec(
    "trade_product_monthly", schemas.TRADE_PRODUCT_MONTHLY, BY_YEAR
)
FX_MONTHLY_MEDIAN = TableSpec(
    "fx_monthly_median", schemas.FX_MONTHLY_MEDIAN, by_month("month_date")
)
PRODUCT_GROUPS = TableSpec("product_groups", schemas.PRODUCT_GROUPS, BY_YEAR)
PRODUCT_SUBGROUPS = TableSpec("product_subgroups", schemas.PRODUCT_SUBGROUPS, BY_YEAR)

MART_PRODUCT_LOCATION = TableSpec(
    "mart_product_location", schemas.MART_PRODUCT_LOCATION, BY_YEAR
)
MART_TRADE_SUMMARY = TableSpec("mart_trade_summary", schemas.MART_TRADE_SUMMARY)

TableReader = Callable[[TableSpec], DataFrame]


@dataclass(frozen=True)
class Warehouse:
    """A folder with one Parquet table per subfolder."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    @classmethod
    def working_copy(
        cls, spark: SparkSession, data_dir: str, *specs: TableSpec
    ) -> Warehouse:
        """Copy input tables into a new scratch warehouse, so that a load can run without modifying the originals."""
        warehouse = cls.scratch(spark)

        def copy_table(spec: TableSpec) -> None:
            warehouse.table(spec).replace(read_table(spark, data_dir, spec.name))

        run_concurrently(spark, [functools.partial(copy_table, spec) for spec in specs])
        return warehouse

    def path(self, name: str) -> str:
        """Return the path of a table, model or export in this warehouse."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, spec: TableSpec) -> Table:
        """Return the table described by ``spec``."""
        return Table(self.spark, self.path(spec.name), spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table, returning an empty DataFrame if it does not exist."""
        return self.table(spec).read()

    def require(self, *specs: TableSpec) -> None:
        """Raise if any of these tables is missing, so that a mistyped path is not treated as an empty warehouse."""
        missing = [spec.name for spec in specs if not self.table(spec).exists()]
        if missing:
            raise FileNotFoundError(f"{self.root} has no table {', '.join(missing)}")

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back."""
        table = self.table(spec)
        table.replace(df)
        return table.read()
