"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate removal."""

from __future__ import annotations

import random
import tracemalloc
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from tests.llm.brute_force import group_by_key, hamming_components, simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    prose,
)
from tests.support import assert_rows, settings, collect_tuples
from tradeloom.llm.gray_index import GrayIndex, gray_rank
from tradeloom.llm.queries import near_duplicates, read_corpus_table
from tradeloom.llm.simhash import (
    _compute_fingerprint,
    _partition_fingerprints,
    drop_near_duplicates,
    fingerprint,
    group_fingerprints,
    near_duplicate_groups,
)
from tradeloom.session import create_local_dataframe


def make_clustered_fingerprints(
    seed: int, count: int, bits: range = range(64)
) -> np.ndarray:
    """Generate distinct fingerprints, mostly by flipping a few of ``bits`` in an earlier fingerprint."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(count // 100 + 1)]
    while len(values) < count:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 4)))
        )
    return np.unique(np.array(values, np.uint64).view(np.int64))


def expected_groups(rows) -> list[tuple]:
    fingerprints = [simhash(row[1]) for row in rows]
    components = hamming_components(fingerprints, 2)
    members = group_by_key(zip(components, rows), lambda pair: pair[0])
    return [
        (
            row[0],
            value,
            min(
                (
                    member[0]
                    for _, member in members[component]
                    if member[0] is not None
                ),
                default=None,
            ),
        )
        for row, value, component in zip(rows, fingerprints, components)
    ]


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1 << 40, (1 << 64) - 1], np.uint64)
    assert (gray_rank(ranks ^ (ranks >> 1)) == ranks).all()


@pytest.mark.parametrize("count", [1, 2, 5, 2500])
@pytest.mark.parametrize("distance", [0, 2, 5])
def test_index_finds_each_close_pair_once(count, distance):
    index = GrayIndex(make_clustered_fingerprints(count, count))
    values = index.fingerprints.view(np.uint64)
    within_distance = np.triu(np.bitwise_count(values[:, None] ^ values) <= distance, 1)
    actual = [
        pair for left, right in index.close_pairs(distance) for pair in zip(left, right)
    ]
    assert sorted(actual) == list(zip(*np.nonzero(within_distance)))


@pytest.mark.parametrize(("bits", "distance"), [(range(64), 3), (range(0, 64, 3), 2)])
def test_groups_match_brute_force_when_oversized_nodes_are_split(spark, bits, distance):
    values = make_clustered_fingerprints(7, 1200, bits).tolist()
    fingerprints_df = create_local_dataframe(
        spark, [(value,) for value in values], "fingerprint long"
    )
    group_minimums = [
        values[root_idx] for root_idx in hamming_components(values, distance)
    ]
    expected = [
        (value, group) for value, group in zip(values, group_minimums) if value != group
    ]
    assert_rows(
        group_fingerprints(fingerprints_df, distance, cell_rows=60, node_rows=60),
        expected,
    )
    assert (
        _partition_fingerprints(fingerprints_df, distance, 60)
        .groupBy("mask", "pattern")
        .count()
        .filter("count > 60")
        .isEmpty()
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_fingerprints_match_brute_force(spark, width):
    texts = [
        None,
        "",
        "One",
        "one TWO",
        "É é\xa0x\x1cy",
        "a a a a b",
        "a\x0bb\x0cc\r\nd",
        prose(1),
    ]
    actual = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(fingerprint("text", width))
        .collect()
    )
    assert [value % (1 << 64) for (value,) in actual] == [
        simhash(text, width) for text in texts
    ]


@search_settings(deadline=None)
@given(st.text("aBé \n\x0b", max_size=60), st.integers(1, 5), st.integers(1, 20))
def test_fingerprints_are_independent_of_chunk_boundaries(text, width, chunk_bytes):
    with mock.patch("tradeloom.llm.simhash._BYTES_AT_ONCE", chunk_bytes):
        assert int.from_bytes(
            _compute_fingerprint(text.encode(), width), "little"
        ) == simhash(text, width)


def test_long_text_is_fingerprinted_in_bounded_memory():
    text = b"again " * 300_000
    tracemalloc.start()
    actual = _compute_fingerprint(text, 3)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert int.from_bytes(actual, "little") == simhash(
        "again again again"
    ) and peak_bytes < len(text)


def test_near_duplicates_query_matches_brute_force(spark, data_dir):
    expected = expected_groups(
        collect_tuples(read_corpus_table(spark, data_dir, "documents"))
    )
    assert_rows(
        near_duplicates(spark, data_dir),
        [(doc_id, f"{value:016x}", group_id) for doc_id, value, group_id in expected],
    )


def test_groups_match_brute_force_on_edge_case_rows(spark):
    actual = [
        (doc_id, value % (1 << 64), group_id)
        for doc_id, value, group_id in near_duplicate_groups(
            make_edge_case_documents(spark)
        ).collect()
    ]
    assert sorted(actual, key=str) == sorted(expected_groups(EDGE_CASE_ROWS), key=str)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = collect_tuples(make_edge_case_documents(spark))
    assert_rows(
        drop_near_duplicates(make_edge_case_documents(spark)),
        [rows[idx] for idx in (0, 3, 6, 7, 8)],
    )


def test_texts_are_shuffled_once_after_map_side_deduplication(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = get_physical_plan(drop_near_duplicates(documents(spark, ["a", "b"])))
    join_to_scan_plan = plan.partition("LeftSemi")[2].partition("LocalTableScan")[0]
    assert (
        join_to_scan_plan.count("Exchange") == 1
        and "Partial" in join_to_scan_plan.partition("Exchange")[2]
    )


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).collect() == []
