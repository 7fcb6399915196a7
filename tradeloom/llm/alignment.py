"""Word sequence comparison: word hashing, winnowing fingerprints and banded local alignment."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NGRAM_WORDS = 3

_HASH_BASE = 0x9E3779B97F4A7C15
_MATCH, _MISMATCH, _GAP = 2, -1, -1

# Maps each letter and digit in the Basic Multilingual Plane to lower case, and every other character to 0.
_CASE_FOLD_TABLE = np.array(
    [ord(chr(point).lower()[0]) * chr(point).isalnum() for point in range(1 << 16)],
    np.uint16,
)


class HashedWords(NamedTuple):
    """The 64-bit hash of each word, with its start and end offsets in code points."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def hash_words(text: str) -> HashedWords:
    """Split the text into alphanumeric words and hash them case-insensitively."""
    folded = _CASE_FOLD_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )
    boundaries = np.flatnonzero(np.diff(folded != 0, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    # Make each word's polynomial hash position-independent: shift it up to a common degree, then back down to 0.
    powers = np.full(len(text) + 1, _HASH_BASE, np.uint64).cumprod()
    shifted_hashes = (
        np.add.reduceat(folded * powers[:-1], starts) * powers[len(text) - starts]
    )
    hashes = shifted_hashes * np.uint64(pow(_HASH_BASE, -len(text), 1 << 64))
    return HashedWords(hashes ^ (hashes >> 29), starts, ends)


def hash_grams(words: np.ndarray) -> np.ndarray:
    """Hash every n-gram of ``NGRAM_WORDS`` consecutive words."""
    ngram_hashes = np.zeros(max(0, len(words) - NGRAM_WORDS + 1), np.uint64)
    for offset in range(NGRAM_WORDS):
        ngram_hashes = (
            ngram_hashes + words[offset : offset + len(ngram_hashes)]
        ) * np.uint64(_HASH_BASE)
    return ngram_hashes


def winnow(ngram_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding window, taking the rightmost on ties.

    See Schleimer et al., "Winnowing: Local Algorithms for Document Fingerprinting" (2003).
    """
    windows = np.lib.stride_tricks.sliding_window_view(ngram_hashes, window_size)
    return np.unique(
        np.arange(len(windows)) + window_size - 1 - windows[:, ::-1].argmin(axis=1)
    )


def align_in_band(
    template: np.ndarray, text: np.ndarray, min_offset: int, max_offset: int
) -> tuple[int, np.ndarray]:
    """Find the best local alignment whose offset (text position minus template position) stays within the bounds.

    Returns the Smith-Waterman score and the (template, text) positions of the matching words, in order.
    """
    positions = np.arange(len(template))[:, None] + np.arange(
        min_offset, max_offset + 1
    )
    is_match = (
        (text.take(positions, mode="clip") == template[:, None])
        & (positions >= 0)
        & (positions < len(text))
    )
    match_scores = np.where(is_match, _MATCH, _MISMATCH)
    gap_penalties = _GAP * np.arange(positions.shape[1])
    scores = np.zeros((len(template) + 1, positions.shape[1] + 1), np.int64)
    for row, row_match_scores in enumerate(match_scores):
        from_prev_row = np.maximum(
            np.maximum(scores[row, :-1] + row_match_scores, scores[row, 1:] + _GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(from_prev_row - gap_penalties) + gap_penalties
        )

    row, diagonal = np.unravel_index(scores.argmax(), scores.shape)
    best_score, pairs = int(scores[row, diagonal]), []
    while score := scores[row, diagonal]:
        if score == scores[row - 1, diagonal] + match_scores[row - 1, diagonal]:
            row -= 1
            if is_match[row, diagonal]:
                pairs.append((row, positions[row, diagonal]))
        elif score == scores[row - 1, diagonal + 1] + _GAP:
            row, diagonal = row - 1, diagonal + 1
        else:
            diagonal -= 1
    return best_score, np.array(pairs[::-1], np.int64).reshape(-1, 2)
