"""Test the operators against brute-force references, with and without hot key splitting."""

from __future__ import annotations

import collections
import itertools
import random
import statistics

import pytest
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from tests.brute_force import edit_distance
from tests.support import (
    assert_rows,
    day,
    settings,
    override_hot_key_threshold,
    collect_tuples,
)
from tradeloom.operators.components import connected_components
from tradeloom.operators.medians import compute_exact_medians
from tradeloom.operators.ordered import (
    keep_latest,
    with_row_numbers,
    with_previous,
    with_running_totals,
)
from tradeloom.operators.skew import HotKeys, find_hot_keys
from tradeloom.operators.spelling import find_fuzzy_matches, generate_blocking_keys
from tradeloom.session import create_local_dataframe

SCHEMA = "key string, step int, value double, copies bigint"


def _make_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    keys = (
        ["hot"] * 400
        + [None] * 150
        + ["sparse"] * 150
        + ["void"] * 60
        + [f"k{n % 40}" for n in range(200)]
    )
    non_null_rates = collections.defaultdict(lambda: 0.8, sparse=0.02, void=0.0)
    return [
        (
            key,
            step,
            float(rng.randrange(60)) if rng.random() < non_null_rates[key] else None,
            rng.randint(1, 3),
        )
        for step, key in enumerate(rng.sample(keys, len(keys)))
    ]


ROWS = _make_skewed_rows()


def _group_rows() -> list[list[tuple]]:
    groups = collections.defaultdict(list)
    for row in ROWS:
        groups[row[0]].append(row)
    return list(groups.values())


@pytest.fixture
def rows(spark):
    return create_local_dataframe(spark, ROWS, SCHEMA).repartition(3)


@pytest.fixture(params=["whole", "hot groups sliced", "all sliced"])
def hot(request, spark, rows):
    with override_hot_key_threshold(
        spark,
        {"whole": 10_000, "hot groups sliced": 25, "all sliced": 1}[request.param],
    ):
        hot_keys = find_hot_keys(rows, ["key"])
    return (
        HotKeys(hot_keys.keys, hot_keys.hashes, min(hot_keys.slices, 17))
        if request.param == "all sliced"
        else hot_keys
    )


def test_only_keys_above_threshold_are_hot(spark, rows):
    assert not find_hot_keys(rows, ["key"]).found
    with override_hot_key_threshold(spark, 50):
        hot_keys = find_hot_keys(rows, ["key"])
    assert (len(hot_keys.hashes), hot_keys.slices) == (4, 16)


def test_slice_size_scales_with_input_to_keep_hot_key_count_below_task_count(spark):
    df = spark.range(60_000).selectExpr("if(id < 20000, -1, id % 1000) AS key")
    with override_hot_key_threshold(spark, 3):
        hot_keys = find_hot_keys(df, ["key"])
    assert (len(hot_keys.hashes), hot_keys.slices) == (1, 67)


def test_with_previous_returns_last_non_null_value(rows, hot):
    expected = []
    for group in _group_rows():
        last_non_null = None
        for row in group:
            expected.append((*row, last_non_null))
            last_non_null = last_non_null if row[2] is None else row[2]
    assert_rows(
        with_previous(rows, ["key"], ["step"], col("value"), "previous", hot), expected
    )


def test_running_totals(rows, hot):
    expected = [
        (*row, running_total, sum(group_row[3] for group_row in group))
        for group in _group_rows()
        for row, running_total in zip(
            group, itertools.accumulate(row[3] for row in group)
        )
    ]
    assert_rows(with_running_totals(rows, ["key"], ["step"], ["copies"], hot), expected)


@pytest.mark.parametrize("weight", [None, "copies"])
def test_exact_medians(rows, hot, weight):
    def compute_median(group, col_idx):
        values = [
            row[col_idx]
            for row in group
            if row[col_idx] is not None
            for _ in range(row[3] if weight else 1)
        ]
        return statistics.median(values) if values else None

    input_df = rows.withColumn("step", col("step").cast("double"))
    expected = [
        (group[0][0], compute_median(group, 2), compute_median(group, 1))
        for group in _group_rows()
    ]
    assert_rows(
        compute_exact_medians(input_df, ["key"], ["value", "step"], weight, hot),
        expected,
    )


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = create_local_dataframe(
        spark, [("same", 1, 5.0, 1)] * 2_000, SCHEMA
    ).repartition(4)
    with override_hot_key_threshold(spark, 50):
        result_df = with_previous(
            duplicates_df, ["key"], ["step"], col("value"), "previous"
        )
        result_rows = collect_tuples(result_df.select("previous", spark_partition_id()))
    assert collections.Counter(previous for previous, _ in result_rows) == {
        None: 1,
        5.0: 1_999,
    }
    assert (
        max(
            collections.Counter(
                partition_id for _, partition_id in result_rows
            ).values()
        )
        <= 2 * 50
    )


def test_row_numbers_are_consecutive_across_partitions_and_ties(spark, rows):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = with_row_numbers(
            rows.select("key"), [asc_nulls_last("key")], "number", after=10
        )
    assert numbered_df.rdd.getNumPartitions() > 4
    sorted_keys = sorted((row[0] for row in ROWS), key=lambda key: (key is None, key))
    assert collect_tuples(numbered_df) == [
        (key, number) for number, key in enumerate(sorted_keys, start=11)
    ]
    assert with_row_numbers(rows.limit(0), ["key"], "number").isEmpty()


def test_keep_latest_retains_all_rows_with_max_version(spark):
    versions = [
        ("a", 1, "old"),
        ("a", 2, "x"),
        ("a", 2, "x"),
        (None, None, "old"),
        (None, 0, "y"),
    ]
    latest_df = keep_latest(
        create_local_dataframe(spark, versions, "key string, version int, note string"),
        ["key"],
        ["version"],
    )
    assert_rows(latest_df, [row for row in versions if row[2] != "old"])


@pytest.fixture
def changes(spark):
    rate_changes = [
        ("a", "2025-01-02", 1.0),
        ("a", "2025-01-04", None),
        ("a", "2025-01-05", 3.0),
        ("b", "2025-01-09", 7.0),
    ]
    parsed_rows = [(key, day(start), rate) for key, start, rate in rate_changes]
    return create_local_dataframe(
        spark, parsed_rows, "key string, start date, rate double"
    )


def test_fuzzy_matching_finds_all_pairs_within_max_edit_distance(spark):
    rng = random.Random(3)
    alphabet = "abі😀"

    def add_typo(word: str) -> str:
        pos = rng.randint(0, len(word))
        return (
            word[:pos] + rng.choice(["", *alphabet]) + word[pos + rng.randint(0, 1) :]
        )

    lengths = [*range(8), *range(8), *range(92, 102), 150, 151, 152]
    reference_words = {"".join(rng.choices(alphabet, k=length)) for length in lengths}
    query_words = {""} | {
        add_typo(add_typo(word)) for word in sorted(reference_words) for _ in range(3)
    }
    query_words |= {
        add_typo(add_typo(add_typo(word))) for word in sorted(reference_words)
    }
    pairs = (
        (a, b, edit_distance(a, b))
        for a in query_words
        for b in reference_words
        if abs(len(a) - len(b)) <= 2
    )
    matches_df = find_fuzzy_matches(
        create_local_dataframe(spark, zip(query_words), "wanted string"),
        create_local_dataframe(
            spark, zip([*reference_words, *reference_words]), "known string"
        ),
    )
    assert_rows(matches_df, [pair for pair in pairs if pair[2] <= 2])


def test_blocking_keys_are_unique_despite_shared_prefix(spark):
    rng = random.Random(4)
    texts = [
        "-" * 96,
        *("x" * 100 + "".join(rng.choices("abc", k=100)) for _ in range(20)),
    ]
    keys = collect_tuples(
        generate_blocking_keys(
            create_local_dataframe(spark, zip(texts), "known string"),
            "known",
            edited=False,
        )
    )
    assert len(keys) == len({key for _, key in keys}) == 66 * len(texts)


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(100, 300), 200)
    edges = [*itertools.pairwise(chain), *((999, leaf) for leaf in range(500, 560))]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7)]
    expected = [(node, 100) for node in range(101, 300)] + [
        (node, 500) for node in (*range(501, 560), 999)
    ]
    assert_rows(
        connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ),
        [*expected, (2, 1), (3, 1)],
    )
