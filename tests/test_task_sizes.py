"""Tests that task counts scale with input size and plans avoid unnecessary sorts, shuffles and broadcasts."""

from __future__ import annotations

import collections
import contextlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import (
    assert_rows,
    settings,
    override_hot_key_threshold,
    list_parquet_files,
    collect_tuples,
)
from tradeloom import schemas
from tradeloom.models.flows import compute_product_flows
from tradeloom.operators.joins import join_salted
from tradeloom.operators.spelling import find_fuzzy_matches
from tradeloom.quality.reconciliation import (
    compute_country_product_gaps,
    find_revised_lines,
)
from tradeloom.session import materialize
from tradeloom.storage.table import BY_YEAR, TableSpec
from tradeloom.storage.warehouse import TRADE_RAW
from tradeloom.vocabulary import TOTAL_MARKER

_SMALL_TASK_CONF = {"spark.tradeloom.taskRows": 500, "spark.sql.shuffle.partitions": 2}


def _make_product_lines(
    spark: SparkSession, count: int, country_expr: str = "id DIV 5"
) -> DataFrame:
    lines_df = spark.range(count, numPartitions=2).selectExpr(
        "concat('01 product ', id) AS name_complex",
        f"CAST(id AS {schemas.MONEY}) AS export_value_th_dol_usa",
        "'trade_01_2025.xlsx' AS source_file",
        "'2025-01' AS period",
        "int(2025 + id DIV 1000000) AS year",
        "DATE '2025-01-01' AS date",
        f"concat('country ', {country_expr}) AS group_label",
        "concat('01 product ', id) AS product_name",
    )
    return lines_df.to(spark.createDataFrame([], schemas.TRADE_RAW).schema)


def _generate_sheet_rows(spark: SparkSession, count: int) -> DataFrame:
    return spark.range(count, numPartitions=2).selectExpr(
        "'trade_01_2025.xlsx' AS source_file",
        "id DIV 10 AS file_idx",
        "int(id % 10) AS row_idx",
        f"array(if(id % 10 = 0, '{TOTAL_MARKER}', '01 product'), string(id), '1', '1', '1', '1', '1') AS cells",
        "string(NULL) AS error",
    )


def _count_rows_per_partition(df: DataFrame) -> list[int]:
    return [
        *collections.Counter(
            row[0] for row in collect_tuples(df.select(spark_partition_id(), "*"))
        ).values()
    ]


@contextlib.contextmanager
def _capture_physical_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plans of the queries executed in the block."""

    def get_recent_queries() -> list:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(30)
        )
        return [executions.apply(index) for index in range(executions.size())]

    plans = []
    seen_ids = {query.executionId() for query in get_recent_queries()}
    yield plans
    plans += [
        query.physicalPlanDescription()
        for query in get_recent_queries()
        if query.executionId() not in seen_ids
    ]


def _get_node_inputs(node: str, plans: list[str]) -> str:
    return " ".join(re.findall(rf"\) {node}(?: \[.*)?\nInput .*", "\n".join(plans)))


def test_product_flows_scale_partitions_and_split_only_hot_keys(spark):
    lines_df = _make_product_lines(spark, 20_000, "if(id % 2 = 0, -1, id DIV 10)")
    with settings(spark, _SMALL_TASK_CONF), override_hot_key_threshold(spark, 500):
        rows = collect_tuples(
            compute_product_flows(lines_df).select(
                spark_partition_id(), "group_label", "export_value_month"
            )
        )
    assert sorted(value for _, _, value in rows) == list(range(20_000))
    assert (
        max(collections.Counter(partition_id for partition_id, _, _ in rows).values())
        < 1_000
    )
    partitions_per_country = collections.Counter(
        country for _, country in {row[:2] for row in rows}
    )
    assert [
        country for country, count in partitions_per_country.items() if count > 1
    ] == ["country -1"]


def test_partitioned_write_avoids_sort_with_default_writer_config(spark, warehouse):
    with settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": 0}
    ), _capture_physical_plans(spark) as plans:
        result = warehouse.table(TRADE_RAW).replace(_make_product_lines(spark, 100))
    assert result.rows == 100 and plans and not _get_node_inputs("Sort", plans)


def test_large_upsert_shuffles_only_key_columns(spark, warehouse):
    table = warehouse.table(
        TableSpec("notes", "key bigint, note string, year int", BY_YEAR)
    )
    columns = [
        "nullif(id % 1500, 7) AS key",
        "concat('old ', id) AS note",
        "int(2024 + id % 2) AS year",
    ]
    existing_df = spark.range(3_000, numPartitions=3).selectExpr(*columns)
    batch_df = existing_df.filter("key IS NULL OR key % 3 != 0").withColumn(
        "note", lit("new")
    )
    table.replace(existing_df)
    with settings(
        spark, {**_SMALL_TASK_CONF, "spark.sql.autoBroadcastJoinThreshold": "4k"}
    ), _capture_physical_plans(spark) as plans:
        table.upsert(batch_df, ["key", "year"])
    assert_rows(
        table.read(),
        [*collect_tuples(existing_df.filter("key % 3 = 0")), *collect_tuples(batch_df)],
    )
    assert "key#" in _get_node_inputs(
        "Exchange", plans
    ) and "note#" not in _get_node_inputs("Exchange", plans)
    assert "key#" not in _get_node_inputs("BroadcastExchange", plans)


def test_salted_join_scales_partitions_when_lookup_is_not_broadcast(spark):
    lookup_df = materialize(spark.range(20_000).selectExpr("id", "-id AS found"))
    with settings(
        spark, {**_SMALL_TASK_CONF, "spark.sql.autoBroadcastJoinThreshold": -1}
    ), override_hot_key_threshold(spark, 500):
        partition_sizes = _count_rows_per_partition(
            join_salted(spark.range(20_000), lookup_df, ["id"], "left")
        )
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 1_000


def test_upsert_by_source_file_avoids_shuffling_full_rows_and_writes_zstd(
    spark, warehouse
):
    table = warehouse.table(TRADE_RAW)
    table.replace(_make_product_lines(spark, 100))
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    ), _capture_physical_plans(spark) as plans:
        table.upsert(_make_product_lines(spark, 2_000), ["source_file"])
    assert table.read().count() == 2_000 and "product_name#" not in _get_node_inputs(
        "Exchange", plans
    )
    assert {file.suffixes[-2] for file in list_parquet_files(table.path)} == {".zstd"}


def test_fuzzy_match_does_not_broadcast_exploded_join_keys(spark):
    reference_df = materialize(
        spark.range(500, numPartitions=1).selectExpr("md5(string(id)) AS known")
    )
    misspelled_df = reference_df.selectExpr("concat(known, 'x') AS wanted")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}
    ), _capture_physical_plans(spark) as plans:
        assert_rows(
            find_fuzzy_matches(misspelled_df, reference_df),
            [(f"{text}x", text, 1) for (text,) in collect_tuples(reference_df)],
        )
    assert plans and "key#" not in _get_node_inputs("BroadcastExchange", plans)


def test_reconciliation_scales_partitions_with_country_count(spark):
    lines_df = _make_product_lines(spark, 10_000)
    with settings(spark, _SMALL_TASK_CONF), override_hot_key_threshold(spark, 500):
        partition_sizes = _count_rows_per_partition(
            compute_country_product_gaps(lines_df.union(lines_df)).filter(
                "product_rows = 5"
            )
        )
    assert sum(partition_sizes) == 2_000 and max(partition_sizes) < 100


def test_revision_detection_scales_partitions_with_row_count(spark):
    existing_df = _make_product_lines(spark, 10_000)
    revised_df = existing_df.withColumn(
        "import_value_th_dol_usa", col("export_value_th_dol_usa")
    )
    with settings(spark, _SMALL_TASK_CONF), override_hot_key_threshold(spark, 500):
        partition_sizes = _count_rows_per_partition(
            find_revised_lines(existing_df, revised_df).filter("change = 'revised'")
        )
    assert sum(partition_sizes) == 10_000 and max(partition_sizes) < 500
