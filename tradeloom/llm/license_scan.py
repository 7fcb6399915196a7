"""Detection of license notices in text, including reflowed, edited or truncated ones.

The templates' winnowed fingerprints form an inverted index. Its size depends only on the templates, so it is shipped in
the task closure and the corpus is not shuffled. Every word trigram of every text is looked up in the index, and a
banded alignment against the template runs only where enough hits line up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_intersect, arrow_udf, get, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tradeloom.llm.alignment import (
    NGRAM_WORDS,
    HashedWords,
    align_in_band,
    hash_grams,
    hash_words,
    winnow,
)
from tradeloom.llm.batches import lengths_to_offsets, iter_text_batches
from tradeloom.llm.license_templates import CATEGORIES, TEMPLATES, Template

_MATCHES_SCHEMA = (
    "array<struct<start: bigint, end: bigint, license: string, category: string,"
    " matched_words: bigint, coverage: double, score: bigint>>"
)
_SLICE_BYTES = 1 << 17
_PREFILTER_BITS = 18

# Each edit changes several n-grams, so a candidate's fingerprint threshold is far below a match's minimum coverage.
_MIN_CANDIDATE_RATIO = 0.1


class Match(NamedTuple):
    """A notice's span in code points, end exclusive. ``coverage`` is the fraction of template words matched."""

    start: int
    end: int
    license: str
    category: str
    matched_words: int
    coverage: float
    score: int


class _Hit(NamedTuple):
    in_text: int
    in_template: int
    diagonal: int


def _chain_hits(
    hits: Sequence[_Hit], template_length: int, band: int
) -> list[list[_Hit]]:
    """Group a template's hits, given in text order, into chains that advance in both the template and the text."""
    chains, active_chains = [], []
    for hit in hits:
        active_chains = [
            chain
            for chain in active_chains
            if hit.in_text - chain[-1].diagonal <= template_length + band
        ]
        candidates = [
            chain for chain in active_chains if chain[-1].in_template < hit.in_template
        ]
        closest = min(
            candidates,
            key=lambda chain: abs(chain[-1].diagonal - hit.diagonal),
            default=None,
        )
        if closest and abs(closest[-1].diagonal - hit.diagonal) <= band:
            closest.append(hit)
        else:
            chains.append([hit])
            active_chains.append(chains[-1])
    return chains


def _resolve_overlaps(matches: list[Match]) -> list[Match]:
    """Keep the highest-scoring of any overlapping matches, breaking ties by coverage and then by license name."""
    selected = []
    covered = bytearray(max((match.end for match in matches), default=0))
    for match in sorted(
        matches,
        key=lambda match: (-match.score, -match.coverage, match.license, match.start),
    ):
        if not any(covered[match.start : match.end]):
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    return sorted(selected)


class LicenseIndex:
    """An inverted index from fingerprints to their positions in the license templates.

    A text that shares ``window + 2`` consecutive words with a template is guaranteed a hit; short templates use a
    narrower window. ``band`` is the longest insertion or deletion that an alignment can span. It is capped at half the
    template length, so that a notice is not confused with an adjacent copy.
    """

    def __init__(
        self,
        templates: Sequence[Template] = TEMPLATES,
        window: int = 4,
        band: int = 12,
        min_coverage: float = 0.5,
    ) -> None:
        self.templates = tuple(templates)
        self.band = band
        self.min_coverage = min_coverage
        self._words = [hash_words(template.text).hashes for template in templates]
        self._required = [
            set(hash_words(template.required).hashes.tolist()) for template in templates
        ]
        self._fingerprints: list[int] = []
        self._postings: dict[int, list[tuple[int, int]]] = {}
        self._screen = np.zeros(1 << _PREFILTER_BITS, bool)
        for template_id, ngrams in enumerate(map(hash_grams, self._words)):
            if not len(ngrams):
                raise ValueError(
                    f"a template of {templates[template_id].license} has fewer than {NGRAM_WORDS} words"
                )
            fingerprint_positions = winnow(
                ngrams, max(1, min(window, len(ngrams) // 5))
            )
            self._fingerprints.append(len(fingerprint_positions))
            self._screen[ngrams[fingerprint_positions] >> (64 - _PREFILTER_BITS)] = True
            for position in fingerprint_positions.tolist():
                self._postings.setdefault(int(ngrams[position]), []).append(
                    (template_id, position)
                )

    def search(self, texts: Sequence[str]) -> list[list[Match]]:
        """Return the non-overlapping license matches in each text, ordered by position."""
        hashes, starts, ends = hash_words("\n".join(texts))
        char_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        word_offsets = np.searchsorted(starts, char_offsets)
        matches_by_row: list[list[Match]] = [[] for _ in texts]
        for (row, template_id), hits in self._hits(
            hash_grams(hashes), word_offsets
        ).items():
            span = slice(word_offsets[row], word_offsets[row + 1])
            words = HashedWords(
                hashes[span],
                starts[span] - char_offsets[row],
                ends[span] - char_offsets[row],
            )
            matches_by_row[row] += self._matches(template_id, hits, words)
        return [_resolve_overlaps(matches) for matches in matches_by_row]

    def _hits(
        self, ngrams: np.ndarray, word_offsets: np.ndarray
    ) -> dict[tuple[int, int], list[_Hit]]:
        """Group hits by text and template. A bitmap prefilter rejects nearly all n-grams before the postings lookup."""
        hits = defaultdict(list)
        candidates = np.flatnonzero(
            self._screen.take((ngrams >> (64 - _PREFILTER_BITS)).view(np.int64))
        )
        rows = np.searchsorted(word_offsets, candidates, side="right") - 1
        in_bounds = candidates + NGRAM_WORDS <= word_offsets[rows + 1]
        candidates = candidates[in_bounds]
        rows = rows[in_bounds]
        for ngram, row, text_pos in zip(
            ngrams[candidates].tolist(),
            rows.tolist(),
            (candidates - word_offsets[rows]).tolist(),
        ):
            for template_id, template_pos in self._postings.get(ngram, ()):
                hits[row, template_id].append(
                    _Hit(text_pos, template_pos, text_pos - template_pos)
                )
        return hits

    def _matches(
        self, template_id: int, hits: Sequence[_Hit], words: HashedWords
    ) -> Iterator[Match]:
        template = self.templates[template_id]
        template_words = self._words[template_id]
        band = min(self.band, len(template_words) // 2)
        for chain in _chain_hits(hits, len(template_words), band):
            diagonals = [hit.diagonal for hit in chain]
            min_offset = min(diagonals) - band
            max_offset = max(diagonals) + band
            if len(chain) < _MIN_CANDIDATE_RATIO * self._fingerprints[template_id]:
                continue
            if not self._required[template_id].issubset(
                words.hashes[
                    max(0, min_offset) : max_offset + len(template_words)
                ].tolist()
            ):
                continue
            score, pairs = align_in_band(
                template_words, words.hashes, min_offset, max_offset
            )
            coverage = len(pairs) / len(template_words)
            if coverage >= self.min_coverage and self._required[template_id].issubset(
                template_words[pairs[:, 0]].tolist()
            ):
                start = int(words.starts[pairs[0, 1]])
                end = int(words.ends[pairs[-1, 1]])
                yield Match(
                    start,
                    end,
                    template.license,
                    template.category,
                    len(pairs),
                    coverage,
                    score,
                )


def scan_licenses(
    documents_df: DataFrame, index: LicenseIndex | None = None
) -> DataFrame:
    """Add or replace the ``licenses`` column, which holds a :class:`Match` for every notice in ``text``.

    Matching ignores case, punctuation and line breaks. A notice that occurs twice is reported twice. Null or empty
    text has no matches. Every row is scanned in full and independently, including duplicates. An empty input yields
    an empty result.
    """
    index = index or LicenseIndex()
    result_type = DataType.fromDDL(_MATCHES_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def search(texts: pa.Array) -> pa.Array:
        batch_results = [
            index.search(batch.to_pylist())
            for batch in iter_text_batches(texts, _SLICE_BYTES)
        ]
        return pa.array(
            [matches for batch in batch_results for matches in batch], arrow_type
        )

    return documents_df.withColumn("licenses", arrow_udf(search, result_type)("text"))


def strictest_category(licenses: Column) -> Column:
    """Return the most restrictive of ``CATEGORIES`` among the matches, or null if there are none."""
    return get(array_intersect(lit(list(CATEGORIES)), licenses.category), 0)
