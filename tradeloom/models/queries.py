"""Model queries over a directory of input tables. Output tables are built in a scratch warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tradeloom.defaults import REPORTING_YEAR, RUN_DATE
from tradeloom.ingest.steps import run_rates_step
from tradeloom.models.flows import (
    country_flows,
    compute_flows_by_code,
    filter_by_year,
    compute_product_flows,
)
from tradeloom.models.marts import export_sorted, build_summary_mart
from tradeloom.models.products import build_subgroups, assign_group_ids
from tradeloom.models.rates import compute_monthly_rates
from tradeloom.session import materialize
from tradeloom.sources.landing import LandingZone
from tradeloom.sources.tables import read_table
from tradeloom.storage import warehouse as tables
from tradeloom.storage.audit import Run
from tradeloom.storage.warehouse import Warehouse
from tradeloom.vocabulary import DOLLAR, EXCLUDED_LABELS


def trade_country_monthly(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Build monthly exports and imports per country, optionally filtered to one year."""
    flows = country_flows(read_table(spark, data_dir, "trade_raw"), year)
    return Warehouse.scratch(spark).publish(tables.TRADE_COUNTRY_MONTHLY, flows)


def trade_product_monthly(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Build monthly exports and imports per country and product line, optionally filtered to one year."""
    flows = compute_product_flows(read_table(spark, data_dir, "trade_raw"), year)
    return Warehouse.scratch(spark).publish(tables.TRADE_PRODUCT_MONTHLY, flows)


def product_flows_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly flows per country and two-digit product code."""
    return compute_flows_by_code(read_table(spark, data_dir, "trade_raw"))


def fx_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly median rates per currency, each with its ratio to the previous median."""
    rates = compute_monthly_rates(read_table(spark, data_dir, "fx_daily"))
    return Warehouse.scratch(spark).publish(tables.FX_MONTHLY_MEDIAN, rates)


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each year's product groups with sequential ids."""
    groups = assign_group_ids(read_table(spark, data_dir, "product_dict_raw"))
    return Warehouse.scratch(spark).publish(tables.PRODUCT_GROUPS, groups)


def product_subgroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each year's product subgroups with product code, English name and group id."""
    dictionary = read_table(spark, data_dir, "product_dict_raw")
    subgroups = build_subgroups(dictionary, assign_group_ids(dictionary))
    return Warehouse.scratch(spark).publish(tables.PRODUCT_SUBGROUPS, subgroups)


def _build_summary(
    spark: SparkSession, data_dir: str, currency: str, excluded: Sequence[str]
) -> DataFrame:
    daily_rates = read_table(spark, data_dir, "fx_daily").filter(
        col("currency_code") == currency
    )
    return build_summary_mart(
        country_flows(read_table(spark, data_dir, "trade_raw")),
        compute_monthly_rates(daily_rates),
        read_table(spark, data_dir, "country_alias"),
        read_table(spark, data_dir, "country"),
        currency=currency,
        excluded=excluded,
    )


def mart_trade_summary(
    spark: SparkSession,
    data_dir: str,
    currency: str = DOLLAR,
    excluded: Sequence[str] = EXCLUDED_LABELS,
) -> DataFrame:
    """Build the summary mart directly from the raw tables: monthly trade per partner, with exchange rate changes."""
    return Warehouse.scratch(spark).publish(
        tables.MART_TRADE_SUMMARY, _build_summary(spark, data_dir, currency, excluded)
    )


def trade_summary_sorted_export(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Export the sorted, numbered summary mart to the new directory ``path``, or to a scratch warehouse by default."""
    summary = _build_summary(spark, data_dir, DOLLAR, EXCLUDED_LABELS)
    return export_sorted(
        summary, path or Warehouse.scratch(spark).path("trade_summary_export")
    )
