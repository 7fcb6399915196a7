"""Batching helpers that bound Python worker memory, regardless of the text lengths in an Arrow batch."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices of roughly equal total size. A slice may exceed ``limit`` by less than its last row."""
    offsets = lengths_to_offsets(sizes + 1)
    num_slices = -(-offsets[-1] // limit)
    boundaries = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], num_slices + 1))
    )
    return [slice(start, end) for start, end in itertools.pairwise(boundaries.tolist())]


def iter_text_batches(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield batches of about ``max_bytes``, replacing nulls with empty strings. Individual texts are never split."""
    filled_texts = texts.fill_null("")
    for batch_slice in split_by_size(
        pc.binary_length(filled_texts).to_numpy(), max_bytes
    ):
        yield filled_texts[batch_slice]
