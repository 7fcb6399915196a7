"""Tests for sharding documents into shards of balanced byte size."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import group_by_key
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents, prose
from tests.support import collect_tuples
from tradeloom.llm.queries import document_shards, read_corpus_table
from tradeloom.llm.sharding import (
    assign_shards,
    largest_differencing,
    assign_groups_to_shards,
    write_shards,
)
from tradeloom.session import create_local_dataframe


def compute_shard_loads(sizes, initial_loads) -> list[int]:
    return (
        (
            np.bincount(
                largest_differencing(sizes, initial_loads), sizes, len(initial_loads)
            )
            + initial_loads
        )
        .astype(int)
        .tolist()
    )


def assert_contiguous_slots(rows) -> None:
    for shard_rows in group_by_key(rows, lambda row: row.shard).values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))


def test_largest_differencing_on_known_examples():
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0])) == [14, 16]
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], [0, 0, 0])) == [8, 11, 11]
    assert compute_shard_loads([3, 3, 4], [0, 10]) == [10, 10]


@given(st.integers(0, 10_000), st.integers(0, 40), st.integers(1, 6))
def test_largest_differencing_matches_reference_implementation(seed, count, num_shards):
    sizes = random.Random(seed).sample(range(1, 10**12), count)
    partials = [[0] * (num_shards - 1) + [size] for size in [*sizes, 0]]
    while len(partials) > 1:
        partials.sort(key=lambda partial: partial[-1] - partial[0])
        partials.append(
            sorted(a + b for a, b in zip(partials.pop(), reversed(partials.pop())))
        )
    assert sorted(compute_shard_loads(sizes, [0] * num_shards)) == partials[0]


def test_block_assignment_balances_skewed_groups_and_isolates_oversized_group(spark):
    rng = random.Random(1)
    sizes = [int(rng.lognormvariate(7, 1)) + 1 for _ in range(6000)] + [
        900_000,
        500_000,
        70_000,
        6_000_000,
    ]
    assigned_df = assign_groups_to_shards(
        create_local_dataframe(spark, enumerate(sizes), "key long, size long"),
        shards=8,
        block_groups=512,
    )
    assert sorted(collect_tuples(assigned_df.drop("shard"))) == list(enumerate(sizes))
    *other_loads, max_load = sorted(
        load for _, load in assigned_df.groupBy("shard").sum("size").collect()
    )
    assert (
        max_load == 6_000_000
        and len(other_loads) == 7
        and other_loads[-1] < 1.001 * other_loads[0]
    )


def test_document_shards_balances_bytes_and_colocates_duplicates(spark, data_dir):
    texts = dict(
        collect_tuples(
            read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
    rows = document_shards(spark, data_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    loads = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(loads) == 16 and loads.max() < 1.001 * loads.min()
    assert_contiguous_slots(rows)


def test_write_shards_writes_rows_in_slot_order(spark, tmp_path):
    corpus_df = documents(
        spark, [prose(seed % 30, 10 + seed % 30) for seed in range(50)]
    )
    write_shards(corpus_df, f"{tmp_path}/shards", 3)
    for shard, rows in group_by_key(
        assign_shards(corpus_df, 3).orderBy("slot").collect(), lambda row: row.shard
    ).items():
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        assert [
            row for file in files for row in collect_tuples(pq.ParquetFile(file).read())
        ] == [row[:5] for row in rows]


def test_handles_edge_case_rows_and_more_shards_than_groups(spark):
    rows = assign_shards(make_edge_case_documents(spark), 16).collect()
    assert sorted((row[:5] for row in rows), key=str) == sorted(EDGE_CASE_ROWS, key=str)
    assert (
        len({(row.text or "", row.shard) for row in rows})
        == len({row.shard for row in rows})
        == 6
    )
    assert {(row.size, row.key) for row in rows} == {("extra", "extra")}
    assert_contiguous_slots(rows)


def test_empty_table(spark):
    assert assign_shards(documents(spark, []), 4).collect() == []
