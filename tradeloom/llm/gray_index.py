"""A hierarchical index of 64-bit fingerprints for joins on Hamming distance.

See Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over MapReduce" (2015).
Neighbours in Gray order share most of their leading bits. Each node stores the bits common to all fingerprints in its
subtree, as a mask and a pattern. Masks only grow with depth, so the distance between two nodes is a lower bound for
their descendants. Once it exceeds the maximum distance, all pairs under those nodes are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_FANOUT = 4
_PAIR_BATCH_SIZE = 1 << 12


class _IndexLevel(NamedTuple):
    masks: np.ndarray
    patterns: np.ndarray


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Return the position of each unsigned code in the reflected binary Gray sequence."""
    ranks = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        ranks ^= ranks >> shift
    return ranks


class GrayIndex:
    """A tree index over ``fingerprints``, which are stored in Gray order."""

    def __init__(self, fingerprints: np.ndarray) -> None:
        self.fingerprints = fingerprints[
            np.argsort(gray_rank(fingerprints.view(np.uint64)))
        ]
        ones = self.fingerprints.view(np.uint64)
        zeros = ~ones
        self._levels = [_IndexLevel(ones | zeros, ones)]
        while len(ones) > 1:
            group_starts = np.arange(0, len(ones), _FANOUT)
            ones = np.bitwise_and.reduceat(ones, group_starts)
            zeros = np.bitwise_and.reduceat(zeros, group_starts)
            self._levels.append(_IndexLevel(ones | zeros, ones))

    def close_pairs(self, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all pairs within Hamming distance ``max_distance``, in batches of bounded size."""
        left_child, right_child = np.divmod(np.arange(_FANOUT**2), _FANOUT)
        stack = [(len(self._levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while stack:
            height, left, right = stack.pop()
            if height == 0:
                yield left[left < right], right[left < right]
                continue
            masks, patterns = self._levels[height - 1]
            left = _FANOUT * left[:, None] + left_child
            right = _FANOUT * right[:, None] + right_child
            is_valid = (left <= right) & (right < len(masks))
            left, right = left[is_valid], right[is_valid]
            is_close = (
                np.bitwise_count(
                    (patterns[left] ^ patterns[right]) & masks[left] & masks[right]
                )
                <= max_distance
            )
            left, right = left[is_close], right[is_close]
            for i in range(0, len(left), _PAIR_BATCH_SIZE):
                stack.append(
                    (
                        height - 1,
                        left[i : i + _PAIR_BATCH_SIZE],
                        right[i : i + _PAIR_BATCH_SIZE],
                    )
                )

    def lowest_reachable(self, max_distance: int) -> np.ndarray:
        """Map each fingerprint to the minimum of its connected component, without storing the close pairs."""
        values, rank = np.unique(self.fingerprints, return_inverse=True)
        root = np.arange(len(values))
        for left, right in self.close_pairs(max_distance):
            while (
                (left_root := root[rank[left]]) != (right_root := root[rank[right]])
            ).any():
                np.minimum.at(
                    root,
                    np.maximum(left_root, right_root),
                    np.minimum(left_root, right_root),
                )
                while (root[root] != root).any():
                    root = root[root]
        return values[root[rank]]
