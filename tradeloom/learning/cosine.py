"""Cosine similarity for baskets and cell centroids. Runs on the executors and imports no other tradeloom modules."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MATCHES = "country string, neighbour string, similarity double"

_VISITORS_AT_ONCE = 2048


def unit_vectors(
    products: pa.ListArray, shares: pa.ListArray, codes: list[str]
) -> np.ndarray:
    """Convert baskets to a dense matrix with one L2-normalised row per basket."""
    row_idx = np.repeat(np.arange(len(products)), products.value_lengths())
    col_idx = pc.index_in(products.flatten(), pa.array(codes, products.type.value_type))
    matrix = np.zeros((len(products), len(codes)))
    matrix[row_idx, col_idx] = shares.flatten()
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def fit_centroids(sample: np.ndarray, count: int, iterations: int = 4) -> np.ndarray:
    """Fit spherical k-means, initialised with the sample's first ``count`` baskets. Empty clusters are dropped."""
    centres = sample[:count]
    for _ in range(iterations):
        sums = np.zeros_like(centres)
        np.add.at(sums, (sample @ centres.T).argmax(axis=1), sample)
        sums = sums[sums.any(axis=1)]
        centres = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centres


def nearest_cells(vectors: np.ndarray, centres: np.ndarray, count: int) -> pa.ListArray:
    """Return the top ``count`` cells for each basket, in descending order of centroid similarity."""
    chunks = np.array_split(vectors, len(vectors) // _VISITORS_AT_ONCE + 1)
    ranked = np.concatenate(
        [np.argsort(-chunk @ centres.T, axis=1)[:, :count] for chunk in chunks]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(vectors) + 1) * count, ranked.ravel().astype(np.int32)
    )


def find_nearest_neighbours(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, codes: list[str]
) -> pa.RecordBatch:
    """Find each query's nearest neighbour among the candidates in its ``cells``, excluding its own country."""
    left, right = (
        unit_vectors(batch["products"], batch["shares"], codes)
        for batch in (queries, candidates)
    )
    self_idx = (
        pc.index_in(queries["country"], candidates["country"]).fill_null(-1).to_numpy()
    )
    candidate_cells = candidates["cells"].flatten().to_numpy()
    query_cells = queries["cells"].flatten().to_numpy()
    order = np.argsort(query_cells)
    row_idx = np.repeat(np.arange(len(left)), queries["cells"].value_lengths())[order]
    query_cells = query_cells[order]
    best = np.full(len(left), -1.0)
    neighbour = np.zeros(len(left), np.int64)
    for cell in np.intersect1d(candidate_cells, query_cells):
        rows = row_idx[slice(*np.searchsorted(query_cells, [cell, cell + 1]))]
        cols = np.flatnonzero(candidate_cells == cell)
        scores = np.where(
            self_idx[rows, None] == cols, -1.0, left[rows] @ right[cols].T
        )
        better = scores.max(axis=1) > best[rows]
        best[rows[better]], neighbour[rows[better]] = (
            scores[better].max(axis=1),
            cols[scores[better].argmax(axis=1)],
        )
    arrays = [
        queries["country"],
        candidates["country"].take(neighbour),
        pa.array(best.clip(max=1.0)),
    ]
    return pa.record_batch(arrays, ["country", "neighbour", "similarity"]).filter(
        best >= 0
    )


def _iter_batch_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in filter(len, batches):
        keys = batch["turn"].to_numpy()
        offsets = {
            *(np.flatnonzero(np.diff(keys)) + 1).tolist(),
            *range(0, len(batch), _VISITORS_AT_ONCE),
            len(batch),
        }
        yield from (
            (keys[start], batch[start:end])
            for start, end in itertools.pairwise(sorted(offsets))
        )


def match_in_shards(
    batches: Iterator[pa.RecordBatch], codes: list[str]
) -> Iterator[pa.RecordBatch]:
    """Find nearest neighbours within each shard.

    Rows must be sorted by ``turn``, which is 2n for the candidates of shard n and 2n + 1 for its queries.
    """
    candidate_key, candidates = None, None
    for key, slices in itertools.groupby(
        _iter_batch_slices(batches), key=lambda item: item[0]
    ):
        if key % 2 == 0:
            candidate_key, candidates = key, pa.concat_batches(
                [batch for _, batch in slices]
            )
        elif candidate_key == key - 1:
            yield from (
                find_nearest_neighbours(queries, candidates, codes)
                for _, queries in slices
            )


def match_all(
    batches: Iterator[pa.RecordBatch], codes: list[str], probes: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Find each probe's nearest neighbour per batch by brute force. All rows must list the same single cell."""
    for candidates in filter(len, batches):
        yield find_nearest_neighbours(probes, candidates, codes)
