"""Balance shards by byte size without splitting groups, using the largest differencing method.

See Karmarkar and Karp, "The Differencing Method of Set Partitioning" (1982). The method is sequential, so groups are
hashed into blocks that are partitioned in parallel. A block cannot balance a group that is large relative to its size.
These few heavy groups are therefore assigned first, recursively, and each block starts from its proportional share of
the resulting shard loads.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from tradeloom.llm.columns import wrap_rows, null_to_empty, unwrap_rows
from tradeloom.operators.joins import join_salted
from tradeloom.operators.ordered import with_row_numbers
from tradeloom.session import materialize, materialize_with_metrics

# A group is heavy if fewer than this many groups of its size would fit in one shard's share of a block.
_GROUPS_PER_PART = 4

# A (load, representative item) pair for each non-empty subset, in descending order of load.
_PartialPartition = list[tuple[int, int]]


def largest_differencing(
    sizes: Sequence[int], initial_loads: Sequence[int]
) -> np.ndarray:
    """Return the shard index of each item, given the shards' ``initial_loads``.

    Each item starts as its own partial partition, and the initial loads form one more. The two with the largest spread
    between heaviest and lightest subset are merged, pairing heaviest with lightest, until one partition remains.
    """
    shards = len(initial_loads)
    parent = list(range(shards + len(sizes)))

    def to_heap_entry(partition: _PartialPartition) -> tuple[int, _PartialPartition]:
        partition.sort(reverse=True)
        return (partition[-1][0] if len(partition) == shards else 0) - partition[0][
            0
        ], partition

    heap = [to_heap_entry([(size, shards + item)]) for item, size in enumerate(sizes)]
    heap.append(
        to_heap_entry([(load, shard) for shard, load in enumerate(initial_loads)])
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        merged = first[: shards - len(second)] + second[: shards - len(first)]
        for (load_a, a), (load_b, b) in zip(
            first[shards - len(second) :], reversed(second)
        ):
            parent[max(a, b)] = min(a, b)
            merged.append((load_a + load_b, min(a, b)))
        heapq.heappush(heap, to_heap_entry(merged))
    for item in range(shards, len(parent)):
        parent[item] = parent[parent[item]]
    return np.array(parent[shards:], np.int32)


def assign_groups_to_shards(
    groups: DataFrame, shards: int, block_groups: int = 16_384
) -> DataFrame:
    """Assign a ``shard`` to each group. Groups must have a distinct ``key`` and a positive ``size``.

    A task holds about ``block_groups`` groups at a time, or 64 per shard if that is more.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    groups, totals = materialize_with_metrics(
        groups.select("key", "size"), count=count("*"), size=F.sum("size")
    )
    if not totals["count"]:
        return groups.withColumn("shard", lit(0))
    num_blocks = math.ceil(
        totals["count"] / max(block_groups, 16 * _GROUPS_PER_PART * shards)
    )
    is_heavy = lit(num_blocks > 1) & (
        col("size") > totals["size"] // (num_blocks * shards * _GROUPS_PER_PART)
    )
    heavy_df = assign_groups_to_shards(groups.filter(is_heavy), shards, block_groups)
    heavy_loads = dict(heavy_df.groupBy("shard").sum("size").collect())
    light_size = totals["size"] - sum(heavy_loads.values())

    def assign_block(block: pa.Table) -> pa.Table:
        sorted_block = block.select(["key", "size"]).sort_by("key")
        sizes = sorted_block["size"].to_pylist()
        block_size = sum(sizes)
        initial_loads = [
            heavy_loads.get(shard, 0) * block_size // light_size
            for shard in range(shards)
        ]
        return sorted_block.append_column(
            "shard", pa.array(largest_differencing(sizes, initial_loads))
        )

    light_df = groups.filter(~is_heavy).withColumn(
        "block", pmod(xxhash64("key"), lit(num_blocks))
    )
    schema = StructType([*groups.schema, StructField("shard", IntegerType())])
    return materialize(
        light_df.groupBy("block")
        .applyInArrow(assign_block, schema)
        .unionByName(heavy_df)
    )


def text_size(text: Column | str) -> Column:
    """Return a text's serialised size: its UTF-8 byte length (0 if null) plus one separator byte."""
    return octet_length(null_to_empty(text)).cast("long") + 1


def text_digest(text: Column | str) -> Column:
    """Return a text's binary SHA-256 digest, treating null as the empty string."""
    return unhex(sha2(null_to_empty(text), 256))


def _join_shard_assignments(
    df: DataFrame, shards: int, group: Column | None, size: Column | None
) -> DataFrame:
    key = (
        text_digest("text")
        if group is None
        else coalesce(group.cast("string").cast("binary"), lit(b""))
    )
    size = text_size("text") if size is None else greatest(size.cast("long"), lit(1))
    keyed_df = wrap_rows(df, key=key, size=size, doc_id=col("doc_id"))
    assignments = assign_groups_to_shards(
        keyed_df.groupBy("key").agg(F.sum("size").alias("size")), shards
    )
    return join_salted(
        keyed_df, assignments.drop("size"), ["key"], dealt_by=["doc_id"]
    ).select("row", "shard", "doc_id")


def assign_shards(
    df: DataFrame, shards: int, group: Column | None = None, size: Column | None = None
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the 0-based index in the shard by ``doc_id``), replacing any columns of those names.

    Rows with the same ``group`` (by default, identical text) share a shard; null and empty values form one group.
    ``size`` defaults to :func:`text_size` and is clamped to at least 1. A group larger than the target shard size
    overfills its shard, and the other shards are balanced. Duplicate rows get adjacent slots; null ids sort first.
    With fewer groups than shards, some shards stay empty. Empty input gives empty output.
    """
    indexed_df = with_row_numbers(
        _join_shard_assignments(df, shards, group, size), ["shard", "doc_id"], "number"
    )
    offsets = broadcast(indexed_df.groupBy("shard").agg(F.min("number").alias("first")))
    return unwrap_rows(
        indexed_df.join(offsets, "shard").withColumn("slot", expr("number - first")),
        "shard",
        "slot",
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: int,
    group: Column | None = None,
    size: Column | None = None,
) -> None:
    """Write the shards from :func:`assign_shards` to new ``shard=<n>`` partitions. File names sort in slot order."""
    sharded_df = unwrap_rows(_join_shard_assignments(df, shards, group, size), "shard")
    sorted_df = sharded_df.repartitionByRange("shard", "doc_id").sortWithinPartitions(
        "shard", "doc_id"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
