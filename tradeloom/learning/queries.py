"""Statistical model queries over a directory of input tables. Fitted models are saved to a scratch warehouse."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from tradeloom.analytics.macro import build_monthly_panel
from tradeloom.analytics.queries import country_monthly_balance, macro_panel
from tradeloom.analytics.rates import compute_benchmark_rates
from tradeloom.defaults import REPORTING_YEAR
from tradeloom.learning import export_forecast, labels, regression
from tradeloom.learning.baskets import Baskets, build_export_baskets
from tradeloom.learning.macro_forecast import forecast_panel
from tradeloom.learning.segments import SEGMENT_CENTROIDS, segment_markets
from tradeloom.learning.similarity import find_nearest_markets
from tradeloom.models.flows import compute_yearly_flows_by_code
from tradeloom.models.products import build_subgroups, assign_group_ids
from tradeloom.session import materialize
from tradeloom.sources.tables import read_table
from tradeloom.storage.warehouse import Warehouse
from tradeloom.vocabulary import DOLLAR

logger = logging.getLogger(__name__)


def _baskets(spark: SparkSession, data_dir: str) -> Baskets:
    return build_export_baskets(
        compute_yearly_flows_by_code(read_table(spark, data_dir, "trade_raw"))
    )


def fit_country_fx_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of each country's exports to the USD exchange rate, controlling for trend."""
    usd_rates_df = compute_benchmark_rates(
        read_table(spark, data_dir, "fx_daily"), {"usd_rate": DOLLAR}
    )
    return regression.fit_export_elasticities(
        country_monthly_balance(spark, data_dir), usd_rates_df
    )


def fit_macro_import_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress imports from all countries on the USD exchange rate, inflation and the policy rate."""
    balance_df = materialize(country_monthly_balance(spark, data_dir))
    panel_df = build_monthly_panel(
        balance_df,
        read_table(spark, data_dir, "fx_daily"),
        read_table(spark, data_dir, "source_pages"),
    )
    model = regression.fit_import_model(balance_df, panel_df)
    warehouse = Warehouse.scratch(spark)
    warehouse.table(regression.IMPORT_INTERCEPTS).replace(model.constants)
    return warehouse.publish(regression.IMPORT_COEFFICIENTS, model.coefficients)


def forecast_country_exports(
    spark: SparkSession, data_dir: str, cutoff: dt.date = dt.date(REPORTING_YEAR, 7, 1)
) -> DataFrame:
    """Forecast six months of exports per country from ``cutoff``. Train on earlier months and hold out the rest."""
    warehouse = Warehouse.scratch(spark)
    balance_df = materialize(
        country_monthly_balance(spark, data_dir).select("country", "date", "exports")
    )
    forecasts_df = export_forecast.forecast(
        export_forecast.train(balance_df, cutoff, warehouse), balance_df
    )
    errors_df = warehouse.publish(
        export_forecast.HOLDOUT_ERRORS,
        export_forecast.compute_holdout_errors(forecasts_df),
    )
    logger.info(
        "held-out errors of the export forecast: %s", errors_df.first().asDict()
    )
    return forecasts_df


def forecast_macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of rates, inflation and trade, with prediction intervals and policy-rate responses."""
    return forecast_panel(macro_panel(spark, data_dir))


def cluster_country_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster export markets into up to eight segments by product mix."""
    segments = segment_markets(_baskets(spark, data_dir))
    Warehouse.scratch(spark).table(SEGMENT_CENTROIDS).replace(segments.means)
    return segments.members


def approx_similar_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each export market's approximate nearest neighbour by product mix."""
    return find_nearest_markets(_baskets(spark, data_dir))


def classify_product_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each report label's product code with a classifier trained on the product dictionary."""
    warehouse = Warehouse.scratch(spark)
    dictionary_df = read_table(spark, data_dir, "product_dict_raw")
    labels.train_classifier(
        build_subgroups(dictionary_df, assign_group_ids(dictionary_df)), warehouse
    )
    predictions_df = materialize(
        labels.classify_labels(warehouse, read_table(spark, data_dir, "trade_raw"))
    )
    agreement_df = warehouse.publish(
        labels.LABEL_AGREEMENT, labels.compute_code_agreement(warehouse, predictions_df)
    )
    logger.info(
        "agreement of predicted and stated product codes: %s",
        agreement_df.first().asDict(),
    )
    return predictions_df
