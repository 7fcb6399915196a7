"""The product and summary marts used by the dashboards.

Lookups are left joins: unmatched flows are kept with nulls, and duplicate lookup keys cause fan-out, which the
uniqueness checks report. Lookups grow with the data, so there are no broadcast hints. Each is materialized so that
Spark knows its size: small ones are broadcast, and joins to large ones salt the hot countries, products and months.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from tradeloom import schemas
from tradeloom.functions.text import is_not_in
from tradeloom.operators.joins import join_salted
from tradeloom.operators.ordered import with_row_numbers
from tradeloom.session import materialize, run_concurrently
from tradeloom.vocabulary import DOLLAR, EXCLUDED_LABELS

EXPORT_ORDER = [
    "country",
    "date",
    "export_value_month",
    "import_value_month",
    "country_id",
]


def _build_country_lookup(
    join_key: str, aliases: DataFrame, countries: DataFrame
) -> DataFrame:
    """Map each exact country alias, in column ``join_key``, to its ``country_id`` and master ``name_en``."""
    alias_lookup = aliases.select(col("name_for_stg").alias(join_key), "country_id")
    return alias_lookup.join(
        countries.select("country_id", "name_en"), "country_id", "left"
    )


def _join_lookups(
    flows: DataFrame, lookups: Mapping[tuple[str, ...], DataFrame]
) -> DataFrame:
    """Left-join each lookup on its keys. Lookups are already denormalized, so the flows need no further joins."""
    materialized = run_concurrently(
        flows.sparkSession,
        [functools.partial(materialize, df) for df in lookups.values()],
    )
    joined = flows
    for join_keys, lookup in zip(lookups, materialized):
        joined = join_salted(joined, lookup, join_keys, "left", sampled=flows)
    return joined


def with_product_lookups(
    flows: DataFrame,
    subgroups: DataFrame,
    groups: DataFrame,
    aliases: DataFrame,
    countries: DataFrame,
    excluded: Sequence[str] = EXCLUDED_LABELS,
) -> DataFrame:
    """Join the product hierarchy on ``product_id`` and ``year``, and country master data on ``group_label``."""
    lookups = {
        ("product_id", "year"): subgroups.drop("subgroup").join(
            groups, ["id_group", "year"], "left"
        ),
        ("group_label",): _build_country_lookup("group_label", aliases, countries),
    }
    return _join_lookups(flows.filter(is_not_in("group_label", excluded)), lookups)


def with_summary_lookups(
    flows: DataFrame,
    monthly_rates: DataFrame,
    aliases: DataFrame,
    countries: DataFrame,
    currency: str = DOLLAR,
    excluded: Sequence[str] = EXCLUDED_LABELS,
) -> DataFrame:
    """Join country master data on ``country``, and the monthly rate for ``currency`` on ``date``."""
    rates = monthly_rates.filter(col("currency_code") == currency).selectExpr(
        "month_date AS date", "median_rate_to_uah", "median_rate_change_ratio"
    )
    lookups = {
        ("country",): _build_country_lookup("country", aliases, countries),
        ("date",): rates,
    }
    return _join_lookups(flows.filter(is_not_in("country", excluded)), lookups)


def build_product_mart(
    flows: DataFrame, *lookups: DataFrame, excluded: Sequence[str] = EXCLUDED_LABELS
) -> DataFrame:
    """Build the product mart by enriching monthly product flows using :func:`with_product_lookups`."""
    enriched = with_product_lookups(flows, *lookups, excluded=excluded)
    return enriched.select(*schemas.column_names(schemas.MART_PRODUCT_LOCATION))


def build_summary_mart(
    flows: DataFrame,
    *lookups: DataFrame,
    currency: str = DOLLAR,
    excluded: Sequence[str] = EXCLUDED_LABELS,
) -> DataFrame:
    """Build the summary mart by enriching monthly country flows using :func:`with_summary_lookups`."""
    enriched = with_summary_lookups(
        flows, *lookups, currency=currency, excluded=excluded
    )
    return enriched.select(*schemas.column_names(schemas.MART_TRADE_SUMMARY))


def export_sorted(summary: DataFrame, path: str) -> DataFrame:
    """Write the summary mart, numbered in country and date order, to the new directory ``path`` and read it back.

    The sort order is preserved when the files are read in filename order.
    """
    sort_cols = [asc_nulls_last(column) for column in EXPORT_ORDER]
    numbered = with_row_numbers(
        summary.select(*EXPORT_ORDER), sort_cols, "position"
    ).select("position", *EXPORT_ORDER)
    numbered.write.parquet(path)
    return summary.sparkSession.read.schema(numbered.schema).parquet(path)
