"""Near-duplicate removal with SimHash (Charikar, 2002), exact for the given Hamming distance.

Fingerprints are deduplicated, then partitioned into cells of bounded size so that any pair within the distance shares
a cell. Each cell is self-joined using a :class:`GrayIndex` and emits at most one edge per fingerprint rather than all
pairs. Connected components then merges the clusters across cells.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from tradeloom.llm.columns import wrap_rows, named_struct, unwrap_rows
from tradeloom.llm.gray_index import GrayIndex
from tradeloom.operators.components import connected_components
from tradeloom.operators.joins import join_salted
from tradeloom.operators.ordered import get_top_n_per_group
from tradeloom.session import materialize, materialize_with_metrics

_SEED = 42
_NODE_KEYS = ["mask", "pattern"]

# A chunk of this size has too few words to overflow the 16-bit counters.
_BYTES_AT_ONCE = 1 << 16
_WORD_END = re.compile(rb"\s|\Z")


def _iter_shingle_chunks(text: bytes, width: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles in chunks, so that memory use does not grow with the word count.

    Lowercasing and splitting operate on bytes, so they only affect A-Z and ASCII whitespace.
    """
    words, start, is_short = [], 0, True
    while start < len(text):
        end = _WORD_END.search(text, start + _BYTES_AT_ONCE).start()
        words, start = words + text[start:end].lower().split(), end
        if len(words) >= width:
            yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
            words, is_short = words[len(words) - width + 1 :], False
    if words and is_short:
        yield [b" ".join(words)]


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(hashes)
    return np.packbits(2 * bit_counts > shingle_count).tobytes()


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Shingles are sequences of ``shingle_words`` consecutive words with A-Z lowercased, including duplicates. A shorter
    text forms a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        packed = [
            _compute_fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(np.frombuffer(b"".join(packed), np.int64))

    return arrow_udf(fingerprint_batch, "long")(text)


def _build_child_masks(num_bands: int) -> Column:
    """Build a node's child masks. Each covers the node's constant bits plus one band of its ``varying`` bits."""
    varying_bits = "filter(sequence(0, 63), bit -> getbit(varying, bit) = 1)"
    band_bits = f"filter({varying_bits}, (bit, at) -> at % {num_bands} = part)"
    mask = f"aggregate({band_bits}, ~varying, (mask, bit) -> mask | shiftleft(1L, bit))"
    return expr(f"transform(sequence(0, {num_bands - 1}), part -> {mask})")


def _partition_fingerprints(
    fingerprints: DataFrame, max_distance: int, node_rows: int
) -> DataFrame:
    """Assign fingerprints to nodes keyed by ``mask`` and ``pattern``, so that every near-duplicate pair shares a node.

    With the bits split into ``max_distance + 1`` bands, near-duplicates match exactly on at least one band. Nodes with
    more than ``node_rows`` fingerprints are split recursively on the bits that vary within them.
    """
    num_bands = max_distance + 1
    root_masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    masks = lit(np.array(root_masks, np.uint64).view(np.int64))
    pending = fingerprints.select("fingerprint", masks.alias("branches"))
    leaf_dfs = []
    while True:
        pending = pending.select("fingerprint", explode("branches").alias("mask"))
        pending = pending.withColumn("pattern", expr("fingerprint & mask"))
        node_stats = pending.groupBy(*_NODE_KEYS).agg(
            count("*").alias("size"),
            expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
        )
        oversized = node_stats.filter(
            f"size > {node_rows} AND bit_count(varying) >= {num_bands}"
        )
        nodes_to_split, metrics = materialize_with_metrics(
            oversized.select(
                *_NODE_KEYS, _build_child_masks(num_bands).alias("branches")
            ),
            nodes=count("*"),
        )
        if not metrics["nodes"]:
            return functools.reduce(DataFrame.unionByName, leaf_dfs, pending)
        joined = materialize(join_salted(pending, nodes_to_split, _NODE_KEYS, "left"))
        leaf_dfs.append(joined.filter("branches IS NULL").drop("branches"))
        pending = joined.filter("branches IS NOT NULL")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 2,
    cell_rows: int = 8192,
    node_rows: int = 65_536,
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its ``root``, the minimum fingerprint in its connected component.

    Roots have no row of their own. Each index holds about ``cell_rows`` fingerprints, possibly plus one node of up to
    ``node_rows``. Neither setting affects the result.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")

    def build_cell_edges(cell: pa.Table) -> pa.Table:
        index = GrayIndex(np.unique(cell["fingerprint"].to_numpy()))
        local_roots = index.lowest_reachable(max_distance)
        return pa.table({"a": index.fingerprints, "b": local_roots}).filter(
            index.fingerprints != local_roots
        )

    num_cells = max(1, math.ceil(fingerprints.count() * (max_distance + 1) / cell_rows))
    partitioned = _partition_fingerprints(fingerprints, max_distance, node_rows)
    with_cells = partitioned.select(
        "fingerprint", pmod(xxhash64(*_NODE_KEYS), lit(num_cells)).alias("cell")
    )
    edges = with_cells.groupBy("cell").applyInArrow(build_cell_edges, "a long, b long")
    return connected_components(edges).toDF("fingerprint", "root")


def _assign_cluster_roots(df: DataFrame, id_col: str, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its cluster ``root`` and its minimum ``id_col`` value."""
    distinct = materialize(df.groupBy("fingerprint").agg(F.min(id_col).alias(id_col)))
    roots = group_fingerprints(distinct, max_distance)
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`fingerprint` and ``component_id``, the minimum id in its cluster.

    Texts are clustered transitively when their fingerprints differ in at most ``max_distance`` bits. Texts without
    words are clustered like any other. Duplicate rows are preserved, ``component_id`` is null only if all ids in the
    cluster are null, and other columns are ignored. Texts are not truncated, and empty input returns no rows.
    """
    hashed = materialize(
        documents.select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    clustered = materialize(_assign_cluster_roots(hashed, "doc_id", max_distance))
    component_ids = materialize(
        clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    component_lookup = materialize(
        join_salted(clustered.drop("doc_id"), component_ids, ["root"]).drop("root")
    )
    return join_salted(hashed, component_lookup, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`near_duplicate_groups` cluster, choosing the smallest id.

    Null ids sort last, and ties are broken by text hash. The texts are shuffled only once.
    """
    row_key = named_struct(
        unnamed=isnull("doc_id"), doc_id=col("doc_id"), text_hash=xxhash64("text")
    )
    hashed = documents.select(
        row_key.alias("identity"),
        fingerprint("text", shingle_words).alias("fingerprint"),
    )
    clustered = _assign_cluster_roots(hashed, "identity", max_distance)
    # Use a string join key on both sides. With struct keys, Spark would cast one side and shuffle the texts again.
    keys_to_keep = clustered.groupBy("root").agg(
        F.min("identity").cast("string").alias("key")
    )
    deduplicated = get_top_n_per_group(
        wrap_rows(documents, key=row_key.cast("string")), ["key"], [lit(0)], 1
    )
    return unwrap_rows(deduplicated.join(keys_to_keep, "key", "left_semi"))
