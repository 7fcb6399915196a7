"""Pivot fitting, distance computation and per-bucket scans for exact inner product search.

Indexed vectors are augmented with an extra coordinate so that all have the maximum norm (Bachrach et al., 2014); for
queries it is 0. A larger inner product then means a smaller Euclidean distance, so the triangle inequality applies.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_SCORE = np.iinfo(np.int64).min
_MAX_SCORE = np.iinfo(np.int64).max

_ANNULUS_ROWS = 256
_REFINEMENT_ITERATIONS = 5

# Bounds are widened by this fraction of the vector norms, which far exceeds any floating-point error.
_TOLERANCE = 1e-6


def as_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    """Convert integer vectors to matrix rows, zero-padded or truncated to ``dimensions``."""
    padded = (
        pc.list_slice(vectors, 0, dimensions, return_fixed_size_list=True)
        .flatten()
        .fill_null(0)
    )
    return padded.to_numpy().astype(np.int64).reshape(-1, dimensions)


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=np.float64).sum(axis=1)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        _squared_norms(points)[:, None] + _squared_norms(pivots) - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _augment_vectors(matrix: np.ndarray, max_squared_norm: float) -> np.ndarray:
    return np.column_stack(
        [matrix, np.sqrt(np.maximum(max_squared_norm - _squared_norms(matrix), 0))]
    )


@dataclass(frozen=True)
class PivotSpace:
    """The pivots (augmented coordinate last) and the maximum squared norm of the indexed vectors."""

    pivots: np.ndarray
    longest_squared: float

    @classmethod
    def fit(cls, sample: np.ndarray, count: int, max_squared_norm: float) -> PivotSpace:
        """Fit pivots with a few k-means iterations, initialized from the first ``count`` sample vectors."""
        points = _augment_vectors(
            sample if len(sample) else np.zeros((1, sample.shape[1])), max_squared_norm
        )
        pivots = np.unique(points[:count], axis=0)
        for _ in range(_REFINEMENT_ITERATIONS):
            assignments = _pairwise_distances(points, pivots).argmin(axis=1)
            pivots = np.stack(
                [
                    points[assignments == pivot].mean(axis=0)
                    for pivot in np.unique(assignments)
                ]
            )
        return cls(pivots, max_squared_norm)

    @property
    def dimensions(self) -> int:
        """The maximum dimensionality of the indexed vectors, before augmentation."""
        return self.pivots.shape[1] - 1

    def entry_distances(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the distance from each indexed vector to each pivot."""
        return _pairwise_distances(
            _augment_vectors(as_matrix(vectors, self.dimensions), self.longest_squared),
            self.pivots,
        )

    def query_distances(self, vectors: pa.ListArray) -> np.ndarray:
        """Return the distance from each query to each pivot."""
        return _pairwise_distances(
            _augment_vectors(as_matrix(vectors, self.dimensions), 0), self.pivots
        )

    def radii(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return each query's search radius: the maximum distance at which a vector can meet its score threshold."""
        squared_norm_sums = _squared_norms(queries) + self.longest_squared
        radii = np.sqrt(
            np.maximum(squared_norm_sums - 2.0 * thresholds, 0)
        ) + _TOLERANCE * np.sqrt(squared_norm_sums)
        return np.where(thresholds > -_MAX_SCORE, radii, np.inf)

    def scores(self, queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Compute exact inner products, using the much faster float64 path when every partial sum is representable."""
        float_scores = queries.astype(np.float64) @ vectors.T.astype(np.float64)
        if _squared_norms(queries).max() * self.longest_squared < 2.0**104:
            return float_scores.astype(np.int64)
        return np.where(
            abs(float_scores) < _MAX_SCORE,
            queries @ vectors.T,
            np.where(float_scores > 0, _MAX_SCORE, -_MAX_SCORE),
        )


class PivotBucket:
    """A bucket of vectors that share a pivot, sorted by distance to it and grouped into annuli."""

    def __init__(self, entries: pa.Table, space: PivotSpace) -> None:
        self._space = space
        self._ids = entries["vec_id"].to_numpy()
        self._vectors = as_matrix(entries["vector"].combine_chunks(), space.dimensions)
        distances = entries["distance"].to_numpy()
        self._firsts = np.arange(0, len(distances), _ANNULUS_ROWS)
        self._inner, self._outer = distances[self._firsts], np.maximum.reduceat(
            distances, self._firsts
        )

    def search(self, probes: pa.RecordBatch, k: int) -> pa.RecordBatch:
        """Return each probe's top ``k`` vectors in this bucket that score at least its ``floor``, excluding its own id.

        The gap between a vector's and a query's pivot distances is a lower bound on the distance between them. Annuli
        are scanned in ascending order of mean gap. Each query skips those outside its radius, which shrinks as better
        matches are found. The scan stops early once no remaining annulus is within any query's radius.
        """
        query_ids = probes["vec_id"].to_numpy()
        distances = probes["distance"].to_numpy()[:, None]
        queries = as_matrix(probes["vector"], self._space.dimensions)
        thresholds = probes["floor"].to_numpy().copy()
        gaps = np.maximum(self._inner - distances, distances - self._outer)
        scan_order = np.argsort(gaps.mean(axis=0))
        top_k = np.empty((3, 0), np.int64)
        for step, annulus in enumerate(scan_order):
            within_radius = (
                gaps[:, scan_order[step:]]
                <= self._space.radii(queries, thresholds)[:, None]
            )
            if not within_radius.any():
                break
            if len(active := np.flatnonzero(within_radius[:, 0])):
                rows, candidate_ids, scores = self._candidates(
                    annulus, queries[active], query_ids[active], thresholds[active], k
                )
                top_k = np.concatenate(
                    [top_k, [active[rows], candidate_ids, scores]], axis=1
                )
                top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
                rank = (
                    np.arange(top_k.shape[1]) - np.searchsorted(top_k[0], top_k[0]) + 1
                )
                thresholds[top_k[0, rank == k]] = top_k[2, rank == k]
                top_k = top_k[:, rank <= k]
        return pa.record_batch(
            {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
        )

    def _candidates(
        self,
        annulus: int,
        queries: np.ndarray,
        query_ids: np.ndarray,
        thresholds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row index, vector id and score of each top-``k`` candidate in the annulus."""
        annulus_slice = slice(
            self._firsts[annulus], self._firsts[annulus] + _ANNULUS_ROWS
        )
        scores = self._space.scores(queries, self._vectors[annulus_slice])
        non_self_mask = self._ids[annulus_slice] != query_ids[:, None]
        if scores.shape[1] > k:
            thresholds = np.maximum(
                thresholds,
                np.partition(np.where(non_self_mask, scores, NO_SCORE), -k, axis=1)[
                    :, -k
                ],
            )
        rows, columns = np.nonzero(non_self_mask & (scores >= thresholds[:, None]))
        return rows, self._ids[annulus_slice][columns], scores[rows, columns]
