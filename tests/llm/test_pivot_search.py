"""Tests for exact top-k vector search."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.brute_force import top_k
from tests.support import assert_matches_sql, assert_rows
from tradeloom.llm.expected_sql import NEAREST_EMBEDDINGS
from tradeloom.llm.pivot_search import PivotIndex, quantize
from tradeloom.llm.queries import nearest_embeddings
from tradeloom.session import create_local_dataframe

RNG = np.random.default_rng(8)
CLUSTERED_VECTORS = RNG.integers(-900, 900, (12, 8))[
    RNG.integers(12, size=3000)
] + RNG.integers(-20, 20, (3000, 8))
CASES = {
    "lengths far apart": (
        RNG.integers(-9, 9, (1500, 6)) * RNG.integers(0, 300, (1500, 1))
    ).tolist(),
    "a third equal and many ties": RNG.integers(-1, 2, (1400, 4)).tolist()
    + [[1, 1, 0, 1]] * 700,
    "beyond exact doubles": (RNG.integers(-2, 3, (200, 3)) + 10**9).tolist(),
    "beyond 64 bits": [
        [10**12, 1],
        [10**12, 2],
        [3, 1],
        *([-(10**12) * n, 0] for n in range(9, 0, -1)),
    ],
    "fewer than k, ragged and empty": [[3, -1], [], [2], [-5, 1, 9]],
}


def table(spark, vectors: dict[int, list[int]]):
    return create_local_dataframe(
        spark, vectors.items(), "vec_id long, vector array<long>"
    )


@pytest.mark.parametrize("case", CASES)
def test_search_matches_brute_force(spark, case):
    vectors = dict(enumerate(CASES[case]))
    queries = {
        **{vec_id: vectors[vec_id] for vec_id in range(0, len(vectors), 40)},
        -1: [0],
        -2: [-4000, 7],
    }
    index = PivotIndex.build(table(spark, vectors), 5, shelf_rows=400, sample_rows=100)
    assert_rows(index.search(table(spark, queries), 5), top_k(vectors, queries, 5))


def test_clusters_are_pruned_and_bucket_sizes_are_bounded(spark):
    vectors = dict(enumerate(CLUSTERED_VECTORS.tolist()))
    queries = {vec_id: vectors[vec_id] for vec_id in range(50)}
    index = PivotIndex.build(table(spark, vectors), 3, shelf_rows=100)
    expected = top_k(vectors, queries, 3)
    assert_rows(index.search(table(spark, queries), 3), expected)
    thresholds_df = create_local_dataframe(
        spark,
        [(row[0], row[3]) for row in expected if row[1] == 3],
        "vec_id long, floor long",
    )
    n_probes = index.shelves_in_reach(
        table(spark, queries).join(thresholds_df, "vec_id")
    ).count()
    assert n_probes < 0.25 * len(queries) * index.shelves.count()
    assert (
        index.entries.groupBy("pivot", "shelf").count().filter("count > 100").isEmpty()
    )


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        nearest_embeddings(spark, data_dir), data_dir, NEAREST_EMBEDDINGS
    )


def test_edge_case_rows(spark):
    valid_rows = [(1, [0.5, -0.001]), (1, [0.5, -0.001]), (2, [1.0, 0.0])]
    invalid_rows = [
        (None, [1.0]),
        (3, None),
        (4, [None, 1.0]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (7, [3e38]),
    ]
    embeddings_df = create_local_dataframe(
        spark, valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = quantize(embeddings_df.withColumn("vector", lit("extra"))).withColumn(
        "pivot", lit("extra")
    )
    assert_rows(
        vectors_df.drop("pivot"), [(1, [128, -1]), (1, [128, -1]), (2, [256, 0])]
    )
    assert_rows(
        PivotIndex.build(vectors_df, 5).search(vectors_df, 5),
        [(1, 1, 2, 32768), (2, 1, 1, 32768)],
    )


def test_empty_table(spark):
    assert (
        PivotIndex.build(table(spark, {}), 5)
        .search(table(spark, {1: [1, 2]}), 5)
        .collect()
        == []
    )
