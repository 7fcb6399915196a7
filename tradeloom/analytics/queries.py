"""Dashboard queries over a directory of input tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tradeloom.analytics import (
    countries,
    macro,
    monitoring,
    network,
    products,
    rates,
    sketches,
)
from tradeloom.defaults import REPORTING_YEAR
from tradeloom.models.flows import (
    compute_flows_by_code,
    compute_product_flows,
    compute_yearly_flows_by_code,
)
from tradeloom.sources.tables import read_table
from tradeloom.storage.warehouse import MART_PRODUCT_LOCATION, Warehouse


def _load_yearly_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_yearly_flows_by_code(read_table(spark, data_dir, "trade_raw"))


def _load_product_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.aggregate_product_months(
        compute_flows_by_code(read_table(spark, data_dir, "trade_raw"))
    )


def _load_daily_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rates.compute_daily_quotes(read_table(spark, data_dir, "fx_daily"))


def country_monthly_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exports, imports, trade balance and import cover per country and month."""
    return countries.compute_monthly_balance(read_table(spark, data_dir, "trade_raw"))


def country_trade_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each master country's yearly trade, share and rank for the trade map."""
    aliases_df = read_table(spark, data_dir, "country_alias")
    master_df = read_table(spark, data_dir, "country")
    return countries.build_trade_map(
        country_monthly_balance(spark, data_dir), aliases_df, master_df
    )


def trade_growth_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's trailing 12-month trade and year-over-year change."""
    return countries.compute_growth_trends(country_monthly_balance(spark, data_dir))


def trade_month_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each country's trade into a year-by-month crosstab."""
    return countries.pivot_by_month(country_monthly_balance(spark, data_dir))


def top_countries_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buyers and suppliers per product and year."""
    return products.get_top_countries(_load_yearly_flows(spark, data_dir))


def product_line_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product lines by descending exports within each country and year."""
    return products.compute_line_pareto(read_table(spark, data_dir, "trade_raw"))


def export_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market concentration of each product's exports."""
    return products.compute_market_concentration(_load_yearly_flows(spark, data_dir))


def seasonal_adjust_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's monthly exports with their trend and seasonally adjusted values."""
    return products.compute_seasonal_adjustment(_load_product_months(spark, data_dir))


def trade_matrix_balancing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual exports by country and product with RAS estimates based on the previous year."""
    return network.balance_matrix(_load_yearly_flows(spark, data_dir))


def trade_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every country and product in the trade network."""
    return network.compute_pagerank(_load_yearly_flows(spark, data_dir))


def fx_calendar_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each currency's rate to every calendar day."""
    return rates.forward_fill_rates(_load_daily_quotes(spark, data_dir))


def fx_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute USD and EUR cross rates for every daily quote."""
    return rates.compute_cross_rates(read_table(spark, data_dir, "fx_daily"))


def fx_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily quotes far from the rolling median, such as those with a misplaced decimal point."""
    return rates.detect_rate_spikes(_load_daily_quotes(spark, data_dir))


def fx_monthly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's monthly range and volatility."""
    return rates.compute_monthly_volatility(_load_daily_quotes(spark, data_dir))


def fx_smoothed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-resistant smoothed trend for each currency."""
    return rates.compute_smoothed_trend(_load_daily_quotes(spark, data_dir))


def inflation_chained_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's chained price index and 12-month inflation."""
    return macro.compute_chained_inflation(read_table(spark, data_dir, "source_pages"))


def macro_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a monthly panel of trade, exchange rates, inflation and the policy rate for the dashboard."""
    fx_daily_df = read_table(spark, data_dir, "fx_daily")
    pages_df = read_table(spark, data_dir, "source_pages")
    panel_df = macro.build_monthly_panel(
        country_monthly_balance(spark, data_dir), fx_daily_df, pages_df
    )
    return Warehouse.scratch(spark).publish(macro.MACRO_PANEL, panel_df)


def indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the macro panel's six indicators."""
    return macro.compute_correlations(macro_panel(spark, data_dir))


def trade_in_local_currency(
    spark: SparkSession,
    data_dir: str,
    base_month: dt.date = dt.date(REPORTING_YEAR, 1, 1),
) -> DataFrame:
    """Convert each country's monthly trade to local currency, euros and constant prices."""
    fx_daily_df = read_table(spark, data_dir, "fx_daily")
    pages_df = read_table(spark, data_dir, "source_pages")
    return macro.convert_to_local_currency(
        country_monthly_balance(spark, data_dir), fx_daily_df, pages_df, base_month
    )


def product_fx_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each product's trade with the USD exchange rate at monthly lags."""
    return macro.compute_usd_lag_correlations(
        _load_product_months(spark, data_dir), read_table(spark, data_dir, "fx_daily")
    )


def etl_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ETL health metrics per source and day for the monitoring dashboard."""
    return monitoring.compute_daily_health(read_table(spark, data_dir, "etl_log"))


def etl_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's failure streaks and their lengths."""
    return monitoring.find_failure_streaks(read_table(spark, data_dir, "etl_log"))


def etl_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources are stale or have missed deliveries."""
    return monitoring.compute_source_freshness(read_table(spark, data_dir, "etl_log"))


def etl_run_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect successful runs with unusually long runtimes or low row counts."""
    return monitoring.detect_run_anomalies(read_table(spark, data_dir, "etl_log"))


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of monthly export flows per product and year."""
    return sketches.estimate_flow_quantiles(
        compute_product_flows(read_table(spark, data_dir, "trade_raw"))
    )


def approx_distinct_trade_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct (country, product line) pairs from stored monthly sketches."""
    sketches_df = sketches.build_monthly_link_sketches(
        read_table(spark, data_dir, "trade_raw")
    )
    return sketches.estimate_distinct_links(
        Warehouse.scratch(spark).publish(sketches.LINK_SKETCHES, sketches_df)
    )


def approx_runtime_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 runtimes of loaders and models over a trailing 7-day window."""
    return sketches.estimate_runtime_percentiles(read_table(spark, data_dir, "etl_log"))
