"""Tokenization using a ``tokenizers`` file, with a per-worker cache of encoded words.

Most tokenizers never merge across the whitespace before a word, so a text's ids are the concatenation of its words'
ids. Arrow deduplicates the words in a batch and looks up their ids, and only cache misses reach the tokenizer.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tradeloom.llm.batches import split_by_size, lengths_to_offsets

# Size limits for a slice of text to encode, a single tokenizer call, and the per-worker word cache.
SLICE_BYTES = 6 << 20
_CALL_BYTES = 1 << 17
_MEMORY_BYTES = 64 << 20
_WORDS_PER_RUN = 256

# Lookup table of UTF-8 leading bytes that cannot start a whitespace character.
_STARTS_WORD = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)

_IDS = pa.list_(pa.uint32())


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _split_into_words(
    texts: pa.Array, starts_word: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the words, each with its leading separator, and the index of each text's first word. No text is copied."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(
        offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
    )
    content = np.frombuffer(data_buffer, np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_starts = text_offsets - text_offsets[0]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[text_starts] = True
    separators = np.flatnonzero(
        ((content == 0x20) | (content == 0x0A)) & ~is_boundary[1:]
    )
    is_boundary[separators[starts_word[content[separators + 1]]]] = True
    offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets + text_offsets[0]), data_buffer
    )
    return words, np.searchsorted(offsets, text_starts)


class Encoder:
    """Encodes texts as token ids without special tokens, truncation or padding."""

    def __init__(self, definition: str, by_word: bool) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.post_processor = None
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        # Added tokens do not absorb a leading space, so the whitespace before them must not be split.
        added_first_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = _STARTS_WORD & ~np.isin(np.arange(256), added_first_bytes)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must not be null."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], _IDS)
        pa.default_memory_pool().release_unused()
        words, first_word_indices = _split_into_words(texts, self._starts_word)
        dict_encoded = words.dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_word_indices), ids.values
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array([], _IDS)

    def _recall(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        input_indices = (
            pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        chunks = split_by_size(pc.binary_length(new_words).to_numpy(), _CALL_BYTES)
        self._ids = pa.concat_arrays(
            [self._ids, *(self._encode_words(new_words[chunk]) for chunk in chunks)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode concatenated words and split the ids by offset, which is twice as fast as encoding each word alone."""
        starts_run = ~pc.match_substring_regex(words, r"^[ \n]\pL").to_numpy(
            zero_copy_only=False
        )
        starts_run[::_WORDS_PER_RUN] = True
        text = "".join(words.to_pylist())
        word_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        runs = list(
            itertools.pairwise([*word_offsets[:-1][starts_run].tolist(), len(text)])
        )
        encodings = self._tokenizer.encode_batch(
            [text[start:end] for start, end in runs], add_special_tokens=False
        )
        token_offsets = [
            start + pos
            for (start, _), encoding in zip(runs, encodings)
            for pos, _ in encoding.offsets
        ]
        ids = np.fromiter(
            itertools.chain.from_iterable(encoding.ids for encoding in encodings),
            np.uint32,
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(np.array(token_offsets, np.int64), word_offsets), ids
        )


@functools.lru_cache(maxsize=8)
def _supports_word_encoding(definition: str) -> bool:
    """Check that the tokenizer has a pre-tokenizer and that per-word and full-text encoding agree on edge cases.

    The probes cover added tokens in context, and all short combinations of a letter, digit, punctuation and whitespace.
    """
    config = json.loads(definition)
    probes = [
        f"of the {token['content']} day"
        for token in [{"content": ""}, *config["added_tokens"]]
    ]
    probes += map("".join, itertools.product("s1.' \n\xa0", repeat=4))
    per_word_ids, full_text_ids = (
        Encoder(definition, by_word).encode(pa.array(probes))
        for by_word in (True, False)
    )
    return config["pre_tokenizer"] is not None and per_word_ids.equals(full_text_ids)


@dataclass(frozen=True)
class BroadcastTokenizer:
    """A tokenizer that tasks can use without access to its file. ``version`` is the file stem plus a content hash."""

    version: str
    _state: Broadcast

    def encoder(self) -> Encoder:
        """Return this worker's encoder, stored on the broadcast value so that later tasks reuse its word cache."""
        state = self._state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(*state["settings"])
        return state["encoder"]


def broadcast_tokenizer(spark: SparkSession, path: str) -> BroadcastTokenizer:
    """Broadcast a tokenizer file. Its size is bounded by the vocabulary."""
    definition = Path(path).read_text(encoding="utf-8")
    version = (
        f"{Path(path).stem}@{hashlib.sha256(definition.encode()).hexdigest()[:12]}"
    )
    settings = (definition, _supports_word_encoding(definition))
    return BroadcastTokenizer(
        version, spark.sparkContext.broadcast({"settings": settings})
    )
