"""Tests for tokenization and sequence packing. All chat turns are synthetic."""

from __future__ import annotations

import itertools
import zlib
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer, normalizers

from tests.llm.brute_force import group_by_key
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    prose,
)
from tests.support import collect_tuples
from tradeloom.llm import tokens
from tradeloom.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    build_conversation_examples,
    build_document_examples,
    pack_examples,
    pack_bins_by_dot_product,
)
from tradeloom.llm.queries import (
    packed_conversations,
    packed_documents,
    read_corpus_table,
)
from tradeloom.llm.settings import (
    CONVERSATION_LIMITS,
    COUNTED_TOKENIZERS,
    DOCUMENT_LIMITS,
    TOKENIZER,
)
from tradeloom.llm.tokens import Encoder, broadcast_tokenizer, tokenizer_path
from tradeloom.session import create_local_dataframe


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.fixture(scope="module", params=COUNTED_TOKENIZERS)
def encoders(request):
    tokenizer_json = Path(tokenizer_path(request.param)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json, by_word=True), Tokenizer.from_str(tokenizer_json)


def assert_packing_within_limits(segments, limits: SequenceLimits) -> float:
    """Assert that sequences are contiguous and within all limits, and return the fraction of non-padding tokens."""
    sequences = group_by_key(
        sorted(segments, key=lambda row: row.offset), lambda row: row.sequence_id
    ).values()
    for sequence in sequences:
        boundaries = list(
            itertools.accumulate((segment.length for segment in sequence), initial=0)
        )
        assert [segment.offset for segment in sequence] == boundaries[:-1]
        assert boundaries[-1] <= limits.tokens and len(sequence) <= limits.segments
        assert (
            sum(getattr(segment, "loss_tokens", 0) for segment in sequence)
            <= limits.loss_tokens
        )
    return sum(segment.length for segment in segments) / (
        len(sequences) * limits.tokens
    )


TEXT_FRAGMENTS = [
    *" \n\t\r\xa0 　\x85\x1ć'.1éΣ\U0001f600",
    "s",
    "The",
    "  ",
    "<|endoftext|>",
]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=6
    )
)
def test_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == expected


def test_whitespace_before_added_token_is_not_split(encoders):
    encoder, tokenizer = encoders
    text = "The end.\n\n<|endoftext|>"
    assert encoder.encode(pa.array([text])).to_pylist() == [
        tokenizer.encode(text, add_special_tokens=False).ids
    ]


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 100)
    encoder, tokenizer = encoders
    for text in map(prose, range(3)):
        assert encoder.encode(pa.array([text])).to_pylist() == [
            tokenizer.encode(text, add_special_tokens=False).ids
        ]


@pytest.mark.parametrize("name", COUNTED_TOKENIZERS)
def test_production_tokenizers_support_word_encoding(name):
    assert tokens._supports_word_encoding(
        Path(tokenizer_path(name)).read_text(encoding="utf-8")
    )


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTED_TOKENIZERS[1]))
    tokenizer.normalizer = normalizers.Strip()
    tokenizer.save(f"{tmp_path}/stripping.json")
    encoded = (
        broadcast_tokenizer(spark, f"{tmp_path}/stripping.json")
        .encoder()
        .encode(pa.array([prose(1)]))
    )
    assert encoded.to_pylist() == [tokenizer.encode(prose(1)).ids]


@given(
    st.lists(
        st.tuples(st.integers(1, 16), st.just(1), st.integers(0, 8)),
        min_size=1,
        max_size=25,
    )
)
def test_bin_packing_matches_exact_arithmetic_reference(items):
    capacity = (16, 4, 8)
    unplaced = list(range(len(items)))
    expected = {}
    for bin_id in range(len(items)):
        remaining = capacity
        while candidates := [
            i
            for i in unplaced
            if all(size <= free for size, free in zip(items[i], remaining))
        ]:
            best = max(
                candidates,
                key=lambda i: sum(
                    Fraction(s * f, c * c)
                    for s, f, c in zip(items[i], remaining, capacity)
                ),
            )
            expected[best] = (bin_id, capacity[0] - remaining[0])
            remaining = [free - size for free, size in zip(remaining, items[best])]
            unplaced.remove(best)
    assert (
        dict(
            enumerate(
                zip(*pack_bins_by_dot_product(np.array(items).T, np.array(capacity)))
            )
        )
        == expected
    )


def test_packs_every_document_token_exactly_once_with_low_padding(
    spark, data_dir, ids_of
):
    packed_df = packed_documents(spark, data_dir)
    segments = packed_df.collect()
    assert assert_packing_within_limits(segments, DOCUMENT_LIMITS) > 0.99
    assert "Exchange" not in get_physical_plan(packed_df)
    segments_by_doc = group_by_key(sorted(segments), lambda row: row.doc_id)
    for doc_id, text in collect_tuples(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        ids, start = np.array(ids_of(text), "<u4"), 0
        for segment in segments_by_doc.pop(doc_id):
            checksum = zlib.crc32(ids[start : start + segment.length])
            assert (segment.start, segment.doc_tokens, segment.ids_crc32) == (
                start,
                len(ids),
                checksum,
            )
            start += segment.length
        assert start == len(ids)
    assert not segments_by_doc


def test_conversation_packing_respects_all_limits(spark, data_dir, ids_of):
    segments = packed_conversations(spark, data_dir).collect()
    assert assert_packing_within_limits(segments, CONVERSATION_LIMITS) > 0.95
    turns = read_corpus_table(spark, data_dir, "conversations").distinct().collect()
    assert sum(segment.length for segment in segments) == sum(
        len(ids_of(turn.text)) for turn in turns
    )
    expected_loss_tokens = sum(
        len(ids_of(turn.text)) for turn in turns if turn.role == "assistant"
    )
    assert sum(segment.loss_tokens for segment in segments) == expected_loss_tokens


def test_edge_case_conversations_round_trip(spark, ids_of):
    turns = [
        (1, 1, "assistant", prose(1, 60)),
        (1, 0, "user", "hello there"),
        (1, 0, "user", "hello there"),
        (1, 2, None, None),
        (1, 4, "assistant", "in the next part"),
        (None, 0, "assistant", "alone"),
        (2, None, "user", "unnumbered"),
    ]
    limits = SequenceLimits(tokens=32, segments=2, loss_tokens=20)
    turns_df = create_local_dataframe(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    packed_df = pack_examples(
        build_conversation_examples(turns_df, turns_per_part=4),
        tokenizer_path(TOKENIZER),
        limits,
    )
    segments = sorted(packed_df.collect(), key=lambda row: row.start)
    assert_packing_within_limits(segments, limits)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, limits.tokens, pad_id=7).collect()
    }

    def unpack_segment(segment) -> list[tuple[int, int]]:
        sequence = sequences[segment.sequence_id]
        id_mask_pairs = list(
            zip(
                np.frombuffer(sequence.ids, "<u4").tolist(),
                sequence.loss_mask,
                strict=True,
            )
        )
        assert len(id_mask_pairs) == limits.tokens and set(
            id_mask_pairs[sum(sequence.segment_lengths) :]
        ) <= {(7, 0)}
        return id_mask_pairs[segment.offset : segment.offset + segment.length]

    actual = [
        sum(map(unpack_segment, group), [])
        for group in group_by_key(
            segments, lambda row: (row.conv_id, row.part)
        ).values()
    ]
    expected = [
        [
            (token, turns[i][2] == "assistant")
            for i in turn_indices
            for token in ids_of(turns[i][3])
        ]
        for turn_indices in ([1, 0, 3], [4], [5], [6])
    ]
    assert sorted(actual) == sorted(expected)


def test_preserves_all_tokens_of_edge_case_documents(spark, ids_of):
    examples_df = build_document_examples(make_edge_case_documents(spark)).withColumn(
        "length", lit("clash")
    )
    segments = (
        pack_examples(examples_df, tokenizer_path(TOKENIZER)).coalesce(1).collect()
    )
    assert_packing_within_limits(segments, SequenceLimits())
    expected = Counter(
        (doc_id, start, ids[start : start + 2048].tobytes())
        for doc_id, ids in (
            (row[0], np.array(ids_of(row[1]), "<u4")) for row in EDGE_CASE_ROWS
        )
        for start in range(0, len(ids), 2048)
    )
    assert (
        Counter(
            (segment.doc_id, segment.start, bytes(segment.ids)) for segment in segments
        )
        == expected
    )


def test_empty_table(spark):
    assert (
        pack_examples(
            build_document_examples(documents(spark, [])), tokenizer_path(TOKENIZER)
        ).collect()
        == []
    )


def test_sequence_limits_must_be_positive():
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(loss_tokens=0)
