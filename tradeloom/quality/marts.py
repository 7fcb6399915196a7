"""Mart validation: control totals, reconciliation against the staged flows, and country mapping diffs."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from tradeloom.functions.numbers import money_sum
from tradeloom.functions.text import is_not_in
from tradeloom.models.lineup import MART_LOOKUPS, MODELS
from tradeloom.schemas import MONEY_SUM
from tradeloom.session import materialize
from tradeloom.storage.table import TableSpec
from tradeloom.storage.warehouse import (
    MART_PRODUCT_LOCATION,
    MART_TRADE_SUMMARY,
    TableReader,
)
from tradeloom.vocabulary import EXCLUDED_LABELS

_FLOW_COLUMNS = {"exports": "export_value_month", "imports": "import_value_month"}
_LABEL_COLUMNS = {MART_TRADE_SUMMARY: "country", MART_PRODUCT_LOCATION: "group_label"}
_RECONCILIATION_COLUMNS = (
    "staged_total",
    "excluded",
    "multiplied",
    "mart_total",
    "unmapped",
)


def compute_control_totals(read: TableReader) -> DataFrame:
    """Compute row counts, flow totals, unresolved lookups and the max USD rate per mart, master country and month."""
    lookups = {
        MART_TRADE_SUMMARY: ("median_rate_to_uah", F.max("median_rate_to_uah")),
        MART_PRODUCT_LOCATION: ("group_name", lit(None).cast("double")),
    }
    summary_df, products_df = (
        read(mart)
        .groupBy(lit(mart.name).alias("mart"), "country_id", "period")
        .agg(
            count("*").alias("row_count"),
            *(money_sum(column).alias(flow) for flow, column in _FLOW_COLUMNS.items()),
            count_if(isnull(lookup_column)).alias("unresolved_rows"),
            rate_expr.alias("usd_rate"),
        )
        for mart, (lookup_column, rate_expr) in lookups.items()
    )
    return summary_df.unionByName(products_df)


def _reconcile_mart(read: TableReader, mart: TableSpec) -> DataFrame:
    flows_df, *lookup_dfs = map(read, MODELS[mart].reads)
    join_keys, join_lookups = MART_LOOKUPS[mart]
    sum_exprs = [money_sum(column).alias(column) for column in _FLOW_COLUMNS.values()]
    staged_df = materialize(flows_df.groupBy(*join_keys, "period").agg(*sum_exprs))
    is_included = is_not_in(_LABEL_COLUMNS[mart], EXCLUDED_LABELS)

    def unpivot_signed_flows(df: DataFrame, **signs: object) -> DataFrame:
        """Unpivot the flows and assign each value to the reconciliation columns in ``signs``, with the given sign."""
        flow_map = create_map(
            *(
                item
                for flow, column in _FLOW_COLUMNS.items()
                for item in (lit(flow), column)
            )
        )
        value = col("value").cast(MONEY_SUM)
        sign_exprs = {
            name: lit(signs.get(name, 0)).cast("int")
            for name in _RECONCILIATION_COLUMNS
        }
        amounts = (
            when(sign > 0, value).when(sign < 0, -value).alias(name)
            for name, sign in sign_exprs.items()
        )
        return df.select("*", explode(flow_map).alias("flow", "value")).select(
            "period", "flow", *amounts
        )

    signed_dfs = [
        unpivot_signed_flows(
            staged_df,
            staged_total=1,
            excluded=~is_included,
            multiplied=-is_included.cast("int"),
        ),
        unpivot_signed_flows(join_lookups(staged_df, *lookup_dfs), multiplied=1),
        unpivot_signed_flows(read(mart), mart_total=1, unmapped=isnull("country_id")),
    ]
    grouped = functools.reduce(DataFrame.union, signed_dfs).groupBy(
        lit(mart.name).alias("mart"), "period", "flow"
    )
    return grouped.agg(
        *(money_sum(name).alias(name) for name in _RECONCILIATION_COLUMNS)
    )


def reconcile_marts(read: TableReader) -> DataFrame:
    """Reconcile staged totals with mart totals per mart, month and flow, accounting for exclusions and join fan-out.

    Fan-out is computed by joining the per-key flow totals to the lookup tables, independently of the mart. A stale
    mart therefore has a ``mart_total`` that does not reconcile. ``unmapped`` is the amount with a null ``country_id``.
    """
    return functools.reduce(
        DataFrame.union, (_reconcile_mart(read, mart) for mart in _LABEL_COLUMNS)
    )


def summarize_country_mappings(read: TableReader) -> DataFrame:
    """Return the row count (``rows``) and total ``exports`` per mart, label, year and master country."""
    summary_df, products_df = (
        read(mart)
        .groupBy(
            lit(mart.name).alias("mart"),
            col(label_column).alias("label"),
            "year",
            "country_id",
        )
        .agg(
            count("*").alias("rows"),
            money_sum(_FLOW_COLUMNS["exports"]).alias("exports"),
        )
        for mart, label_column in _LABEL_COLUMNS.items()
    )
    return summary_df.union(products_df)


def diff_country_mappings(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return before/after rows and exports for :func:`summarize_country_mappings` groups whose row count changed."""
    sides = {"before": before_df, "after": after_df}
    union_df = functools.reduce(
        DataFrame.union,
        (df.withColumn("side", lit(side)) for side, df in sides.items()),
    )
    return (
        union_df.groupBy("mart", "label", "year", "country_id")
        .agg(
            *(
                expr(f"sum(if(side = '{side}', `rows`, 0)) AS rows_{side}")
                for side in sides
            ),
            *(
                money_sum(expr(f"if(side = '{side}', exports, NULL)")).alias(
                    f"exports_{side}"
                )
                for side in sides
            ),
        )
        .filter("rows_before != rows_after")
    )
