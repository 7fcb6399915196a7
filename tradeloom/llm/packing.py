"""Pack examples into training sequences, subject to limits on tokens, segments and loss tokens.

Implements vector bin packing with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing"
(2011). A few thousand examples are enough to pack sequences tightly, so each task encodes and packs its own rows in
pools of a few megabytes. This avoids both a shuffle and key skew.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    collect_set,
    concat,
    floor,
    lit,
    octet_length,
    rpad,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tradeloom.llm.batches import split_by_size, lengths_to_offsets
from tradeloom.llm.columns import named_struct, null_to_empty, unwrap_rows
from tradeloom.llm.tokens import SLICE_BYTES, Encoder, broadcast_tokenizer

_NUMERIC_COLUMNS = (
    "start",
    "length",
    "example_tokens",
    "loss_tokens",
    "sequence_id",
    "offset",
)
_SEGMENT_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in _NUMERIC_COLUMNS), "ids binary", "loss_mask binary"]
)


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError(f"every limit must be at least 1: {self}")


def build_document_examples(documents: DataFrame) -> DataFrame:
    """Convert each document to a single-turn example in which every token contributes to the loss."""
    return documents.select(
        "doc_id", array(named_struct(text=col("text"), learn=lit(True))).alias("turns")
    )


def build_conversation_examples(
    conversations: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = 256,
) -> DataFrame:
    """Convert each conversation to an example in which only turns from ``loss_roles`` contribute to the loss.

    Long conversations are split by ``part`` to bound row size. Rows are deduplicated, and turns with the same number
    are ordered by text. A turn with a null conversation id or turn number becomes its own example.
    """
    has_position = col("conv_id").isNotNull() & col("turn").isNotNull()
    part = when(has_position, floor(col("turn") / turns_per_part)).otherwise(
        xxhash64("turn", "role", "text")
    )
    turn = struct("turn", "text", col("role").isin(*loss_roles).alias("learn"))
    return (
        conversations.select("conv_id", part.alias("part"), turn.alias("turn"))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_set("turn")).alias("turns"))
    )


def _build_demand_queues(
    demands: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Queue items by demand. Return the distinct demands, the queue heads and each item's successor (-1 if none)."""
    order = np.lexsort(demands)
    is_first = np.diff(demands[:, order], prepend=-1).any(axis=0)
    successors = np.full(len(order), -1)
    successors[order[:-1]] = np.where(is_first[1:], -1, order[1:])
    return (
        demands.take(order[is_first], axis=1).astype(np.float64),
        order[is_first],
        successors,
    )


def pack_bins_by_dot_product(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and its offset within that bin along the first dimension.

    ``demands`` has shape (dimensions, items). Bins are filled one at a time. Among the items that still fit, each step
    picks the one whose demand has the largest dot product with the remaining capacity, both normalized by ``capacity``.
    Ties go to the first item. Items with equal demand share a queue, so each distinct demand is scored once per step.
    """
    bins = np.full(demands.shape[1], -1)
    offsets = np.zeros(demands.shape[1], np.int64)
    unique_demands, heads, successors = _build_demand_queues(demands)
    scale = 1.0 / np.square(capacity)
    bin_id = 0
    while len(active_queues := np.flatnonzero(heads >= 0)):
        remaining = capacity.astype(np.float64)
        candidates = unique_demands.take(active_queues, axis=1)
        while len(active_queues):
            scores = (remaining * scale).dot(candidates)
            tied = (scores == scores[scores.argmax()]).nonzero()[0]
            best = (
                tied[0] if len(tied) == 1 else tied[heads[active_queues[tied]].argmin()]
            )
            item = heads[active_queues[best]]
            bins[item], offsets[item], heads[active_queues[best]] = (
                bin_id,
                capacity[0] - remaining[0],
                successors[item],
            )
            remaining -= candidates[:, best]
            fits = (candidates <= remaining[:, None]).all(axis=0)
            fits[best] &= successors[item] >= 0
            active_queues = active_queues[fits]
            candidates = candidates.compress(fits, axis=1)
        bin_id += 1
    return bins, offsets


def _encode_examples(
    examples: pa.ListArray, encoder: Encoder, eos_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize examples and return the concatenated token ids, the loss mask and the example offsets."""
    turns = examples.flatten()
    encoded = encoder.encode(turns.field("text"))
    lengths = encoded.value_lengths().to_numpy()
    token_ids = np.insert(
        encoded.flatten().to_numpy(), lengths_to_offsets(lengths)[1:], eos_id
    ).astype("<u4", copy=False)
    loss_mask = np.repeat(
        turns.field("learn").to_numpy(zero_copy_only=False), lengths + 1
    )
    return (
        token_ids,
        loss_mask,
        lengths_to_offsets(lengths + 1)[
            lengths_to_offsets(examples.value_lengths().to_numpy())
        ],
    )


def _split_examples(
    example_offsets: np.ndarray, loss_mask: np.ndarray, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Split each example into the fewest segments within ``limits``. Yield (example index, length, loss tokens)."""
    for example_idx, (start, end) in enumerate(
        zip(example_offsets.tolist(), example_offsets[1:].tolist())
    ):
        while start < end:
            window = loss_mask[start : min(end, start + limits.tokens)]
            loss_tokens = np.count_nonzero(window)
            length = (
                len(window)
                if loss_tokens <= limits.loss_tokens
                else np.flatnonzero(window)[limits.loss_tokens]
            )
            yield example_idx, length, min(loss_tokens, limits.loss_tokens)
            start += length


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _pack_pool(
    pool: pa.RecordBatch,
    encoder: Encoder,
    limits: SequenceLimits,
    eos_id: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    token_ids, loss_mask, example_offsets = _encode_examples(
        pool["turns"], encoder, eos_id
    )
    example_idx, lengths, loss_tokens = (
        np.array(list(_split_examples(example_offsets, loss_mask, limits)), np.int64)
        .reshape(-1, 3)
        .T
    )
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    bins, bin_offsets = pack_bins_by_dot_product(
        np.stack([lengths, np.ones_like(lengths), loss_tokens]), capacity
    )
    segment_offsets = lengths_to_offsets(lengths)
    return pa.record_batch(
        {
            "row": pool["row"].take(example_idx),
            "start": segment_offsets[:-1] - example_offsets[example_idx],
            "length": lengths,
            "example_tokens": np.diff(example_offsets)[example_idx],
            "loss_tokens": loss_tokens,
            "sequence_id": first_sequence_id + bins,
            "offset": bin_offsets,
            "ids": _to_binary_array(token_ids, segment_offsets),
            "loss_mask": _to_binary_array(loss_mask, segment_offsets),
        }
    )


def pack_examples(
    examples: DataFrame,
    tokenizer_file: str,
    limits: SequenceLimits = SequenceLimits(),
    eos_id: int = 1,
) -> DataFrame:
    """Tokenize examples and pack them into sequences, splitting only those that exceed a limit on their own.

    ``examples`` has key columns, which are passed through, and ``turns``, an array of ``text`` and ``learn`` (whether
    the turn contributes to the loss). ``eos_id`` is appended to every turn. The result has one row per segment: its
    ``start`` in the example, ``length``, ``example_tokens``, ``loss_tokens``, ``sequence_id``, ``offset`` in that
    sequence, ``ids`` as little-endian uint32, and a ``loss_mask`` of one byte per token. These overwrite key columns
    of the same name.

    Null text is treated as empty and a null ``learn`` as false. Examples without turns are dropped, and duplicate rows
    are retained. Ties go to the smaller key, so task retries are deterministic. Sequence ids are unique but not
    consecutive. Each sequence comes from a single input partition; repartition first to mix sources. Examples are
    never truncated: every token belongs to exactly one segment. Empty input produces empty output.
    """
    tokenizer = broadcast_tokenizer(examples.sparkSession, tokenizer_file)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        num_sequences = 0
        for batch in batches:
            for pool_slice in split_by_size(batch["bytes"].to_numpy(), SLICE_BYTES):
                first_sequence_id = (
                    batch["partition"][0].as_py() << 32
                ) + num_sequences
                segments = _pack_pool(
                    batch[pool_slice],
                    tokenizer.encoder(),
                    limits,
                    eos_id,
                    first_sequence_id,
                )
                num_sequences += pc.count_distinct(segments["sequence_id"]).as_py()
                yield segments

    turns = transform(
        "turns",
        lambda turn: named_struct(
            text=null_to_empty(turn.text), learn=turn.learn.eqNullSafe(True)
        ),
    )
    size_bytes = aggregate(
        "turns", lit(0).cast("long"), lambda acc, turn: acc + octet_length(turn.text)
    )
    sorted_examples = (
        examples.filter(size("turns") > 0)
        .select(struct("*").dropFields("turns").alias("row"), turns.alias("turns"))
        .sortWithinPartitions("row", "turns")
        .withColumns({"bytes": size_bytes, "partition": spark_partition_id()})
    )
    segment_schema = StructType.fromDDL(_SEGMENT_SCHEMA)
    return unwrap_rows(
        sorted_examples.mapInArrow(
            pack_partition, StructType([sorted_examples.schema["row"], *segment_schema])
        ),
        *segment_schema.names,
    )


def assemble_sequences(
    segments: DataFrame, seq_length: int, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with ``ids`` and ``loss_mask`` padded to ``seq_length``, plus ``segment_lengths``."""
    sorted_segments = sort_array(
        collect_list(struct("offset", "length", "ids", "loss_mask"))
    )
    padding = {"ids": pad_id.to_bytes(4, "little"), "loss_mask": b"\0"}
    padded_cols = [
        rpad(
            aggregate(f"pieces.{name}", lit(b""), lambda acc, x: concat(acc, x)),
            seq_length * len(pad),
            lit(pad),
        )
        for name, pad in padding.items()
    ]
    return (
        segments.groupBy("sequence_id")
        .agg(sorted_segments.alias("pieces"))
        .select("sequence_id", *padded_cols, "pieces.length")
        .toDF("sequence_id", *padding, "segment_lengths")
    )
