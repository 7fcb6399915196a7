"""Data quality and reconciliation queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tradeloom.quality import checks, reconciliation
from tradeloom.quality.countries import (
    find_identity_clusters,
    match_labels,
    suggest_countries,
)
from tradeloom.quality.deliveries import count_delivery_outcomes
from tradeloom.quality.dictionary import find_yearly_changes
from tradeloom.quality.marts import reconcile_marts
from tradeloom.sources.landing import LandingZone
from tradeloom.sources.tables import read_table
from tradeloom.storage.warehouse import (
    PRODUCT_GROUPS,
    PRODUCT_SUBGROUPS,
    TRADE_COUNTRY_MONTHLY,
    TRADE_PRODUCT_MONTHLY,
)


def reconcile_country_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's reported total with the sum of its products in the same file."""
    return reconciliation.compute_country_product_gaps(
        read_table(spark, data_dir, "trade_raw")
    )


def reconcile_file_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's total row with the sum of its country rows."""
    return reconciliation.compute_file_total_gaps(
        read_table(spark, data_dir, "trade_raw")
    )


def respelled_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product lines whose spelling changed within a year, with the resulting overstatement of exports."""
    return reconciliation.find_respelled_lines(read_table(spark, data_dir, "trade_raw"))


def landing_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payloads, pages, reports, workbooks and dictionary files that the loaders would accept and reject."""
    return count_delivery_outcomes(LandingZone(spark, data_dir))


def reconcile_published_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product line's published percentage of prior-year exports with the recomputed value."""
    return reconciliation.compare_published_growth(
        read_table(spark, data_dir, "trade_raw")
    )


def trade_series_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-to-date product series with anomalies that distort the monthly flows."""
    return reconciliation.find_series_anomalies(
        read_table(spark, data_dir, "trade_raw")
    )


def country_match_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each country label in the reports against the country alias table."""
    return match_labels(
        read_table(spark, data_dir, "trade_raw"),
        read_table(spark, data_dir, "country_alias"),
    )


def country_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest countries for report labels that are missing from the alias table."""
    return suggest_countries(
        country_match_normalized(spark, data_dir),
        read_table(spark, data_dir, "country_alias"),
    )


def country_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clusters of country IDs connected by shared names or aliases."""
    return find_identity_clusters(
        read_table(spark, data_dir, "country_alias"),
        read_table(spark, data_dir, "country"),
    )
