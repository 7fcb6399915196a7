"""Ingestion queries over a directory of input tables. Each loads a scratch warehouse and returns the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.defaults import REPORTING_YEAR, RUN_DATE
from tradeloom.ingest import steps
from tradeloom.ingest.run_reports import log_reports
from tradeloom.session import materialize
from tradeloom.sources.landing import LandingZone
from tradeloom.storage.audit import Run
from tradeloom.storage.warehouse import (
    FX_DAILY,
    INFLATION_MONTHLY,
    POLICY_RATE_DAILY,
    TRADE_RAW,
    Warehouse,
)


def load_fx_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily exchange rate table after overwriting the dates covered by the landed payloads."""
    warehouse = Warehouse.working_copy(spark, data_dir, FX_DAILY)
    steps.run_rates_step(Run(warehouse, RUN_DATE), LandingZone(spark, data_dir))
    return warehouse.read(FX_DAILY)


def trade_replace_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trade table after overwriting the years covered by the landed reports."""
    warehouse = Warehouse.working_copy(spark, data_dir, TRADE_RAW)
    steps.run_reports_step(Run(warehouse, RUN_DATE), LandingZone(spark, data_dir))
    return warehouse.read(TRADE_RAW)


def load_inflation_monthly(
    spark: SparkSession, data_dir: str, year: int | None = REPORTING_YEAR
) -> DataFrame:
    """Load and return monthly inflation per area for ``year``."""
    warehouse = Warehouse.scratch(spark)
    steps.run_inflation_step(
        Run(warehouse, RUN_DATE), LandingZone(spark, data_dir), year
    )
    return warehouse.read(INFLATION_MONTHLY)


def log_run_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landed run reports to the audit log and return the new rows."""
    return log_reports(
        Run(Warehouse.scratch(spark), RUN_DATE),
        LandingZone(spark, data_dir).run_results(),
    )
