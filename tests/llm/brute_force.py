"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = (
        [
            tokens[i : i + shingle_size]
            for i in range(max(1, len(tokens) - shingle_size + 1))
        ]
        if tokens
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int(((hashes >> bit) & 1).sum()) > len(hashes)
    )


def hamming_components(fingerprints: Sequence[int], max_distance: int) -> list[int]:
    """Label each fingerprint with the smallest index in its connected component."""
    values = np.array([value % (1 << 64) for value in fingerprints], np.uint64)
    component_ids = np.full(len(values), -1)
    for root in range(len(values)):
        frontier = [root] if component_ids[root] < 0 else []
        while frontier:
            is_neighbor = (
                np.bitwise_count(values ^ values[frontier.pop()]) <= max_distance
            )
            unvisited_neighbors = np.flatnonzero(is_neighbor & (component_ids < 0))
            component_ids[unvisited_neighbors] = root
            frontier += unvisited_neighbors.tolist()
    return component_ids.tolist()


def find_secrets_by_regex(text: str | None) -> list[tuple[str, int, int]]:
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = (
        ("assign", assignment, 2, 8),
        ("access", r"AKIA[A-Z0-9]+", 0, 16),
        ("hex", r"[0-9a-f]+", 0, 32),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def top_k(
    vectors: dict[int, list[int]], queries: dict[int, list[int]], k: int
) -> list[tuple[int, int, int, int]]:
    rows = []
    for query_id, query in queries.items():
        dot_products = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in vectors.items()
        }
        scores = [
            (-max(1 - 2**63, min(product, 2**63 - 1)), vec_id)
            for vec_id, product in dot_products.items()
        ]
        neighbors = sorted(entry for entry in scores if entry[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(neighbors, 1)
        ]
    return rows


def group_by_key(rows, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups
