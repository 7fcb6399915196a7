"""Test the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import collections
import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.support import settings, override_hot_key_threshold, collect_tuples
from tradeloom.analytics import queries as analytics
from tradeloom.models.flows import compute_product_flows
from tradeloom.models.marts import with_product_lookups
from tradeloom.operators.joins import join_null_safe, join_aggregated
from tradeloom.quality import queries as quality
from tradeloom.sources.tables import read_table
from tradeloom.storage.warehouse import MART_PRODUCT_LOCATION, TRADE_RAW, Warehouse


def _explain_plan(df: DataFrame) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer), settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 2_000}
    ):
        df.explain()
    return buffer.getvalue()


def _count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_single_year_flows_use_partition_pruning(spark, tiny_dir):
    raw_df = Warehouse.working_copy(spark, tiny_dir, TRADE_RAW).read(TRADE_RAW)
    assert re.search(
        r"PartitionFilters: \[[^]]*= 2024",
        _explain_plan(compute_product_flows(raw_df, 2024)),
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.fx_calendar_asof,
        analytics.fx_cross_rates,
        analytics.trade_in_local_currency,
        analytics.product_fx_lag_correlation,
        analytics.etl_source_freshness,
        quality.country_alias_suggestions,
    ],
)
def test_joins_are_equi_joins(spark, tiny_dir, query):
    assert not re.search(
        "NestedLoop|Cartesian|Python", _explain_plan(query(spark, tiny_dir))
    )


def test_large_lookup_joins_handle_country_skew_without_shuffling_by_product_group(
    spark,
):
    label = "string(if(id % 3 = 0, 0, id % 5000))"
    code = "string(if(id % 3 = 1, 0, id % 997))"
    flows_df = spark.range(90_000).selectExpr(
        f"{label} AS group_label", f"{code} AS product_id", "2025 AS year"
    )
    countries_df = spark.range(5_000).selectExpr(
        "string(id) AS name_for_stg", "id AS country_id", "'x' AS name_en"
    )
    subgroups_df = spark.range(900).selectExpr(
        "string(id) AS product_id", "2025 AS year", "id % 3 AS id_group"
    )
    groups_df = spark.range(3).selectExpr(
        "id AS id_group", "2025 AS year", "'g' AS group_name"
    )
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 32,
    }
    with settings(spark, large_input_conf), override_hot_key_threshold(spark, 500):
        mart_df = with_product_lookups(
            flows_df, subgroups_df, groups_df, countries_df, countries_df
        )
        result_rows = collect_tuples(
            mart_df.select(
                spark_partition_id(),
                "group_label",
                "country_id",
                "product_id",
                "id_group",
            )
        )
        assert not re.search(r"hashpartitioning\([^)]*id_group", _explain_plan(mart_df))
    assert (
        len(result_rows) == 90_000
        and max(collections.Counter(row[0] for row in result_rows).values())
        < 2.5 * 90_000 / 32
    )
    for _, label, country_id, code, group_id in result_rows:
        assert (country_id, group_id) == (
            int(label),
            int(code) % 3 if int(code) < 900 else None,
        )


@pytest.mark.parametrize(
    "join",
    [
        lambda df: join_aggregated(
            df, df.groupBy("label").agg(F.max("id").alias("last")), ["label"]
        ),
        lambda df: join_null_safe(
            df, df.filter("id = 1").select("label").distinct(), ["label"], "left_anti"
        ),
    ],
    ids=["summary", "upsert"],
)
def test_aqe_skew_join_applies_when_broadcast_is_disabled(spark, join):
    large_input_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": 64,
    }
    facts_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "string(if(id % 3 = 0, 0, id % 5000)) AS label"
    )
    with settings(spark, large_input_conf):
        joined_df = join(facts_df)
        joined_df.toArrow()
        final_plan = _explain_plan(joined_df).partition("Initial Plan")[0]
    assert (
        final_plan.count("SortMergeJoin")
        == final_plan.count("SortMergeJoin(skew=true)")
        > 0
    )
