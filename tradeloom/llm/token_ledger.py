"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive, so a delta only needs the amounts to add or subtract. A commit therefore reads the batch and the
previous totals without rescanning the corpus.
"""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, octet_length

from tradeloom.llm.batches import iter_text_batches
from tradeloom.llm.columns import null_to_empty
from tradeloom.llm.tokens import SLICE_BYTES, BroadcastTokenizer, broadcast_tokenizer
from tradeloom.session import create_empty_dataframe, get_hadoop_fs_and_path, observe

GROUP = ("source", "lang", "tokenizer_version")
MEASURES = ("documents", "tokens", "bytes")
TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, documents bigint, tokens bigint, bytes bigint"

_COMMIT_NAME_PATTERN = re.compile(r"\d{12}-(.*)")


class UnbalancedBatchError(ValueError):
    """Raised when a batch subtracts counts that do not match what the ledger recorded."""


def _count_with_tokenizer(texts: DataFrame, tokenizer: BroadcastTokenizer) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            encode = tokenizer.encoder().encode
            lengths = [
                encode(chunk).value_lengths()
                for chunk in iter_text_batches(batch["text"], SLICE_BYTES)
            ]
            yield batch.drop_columns("text").append_column(
                "tokens", pa.concat_arrays(lengths).cast(pa.int64())
            )

    schema = texts.drop("text").selectExpr("*", "bigint(null) AS tokens").schema
    return texts.mapInArrow(count_partition, schema).withColumn(
        "tokenizer_version", lit(tokenizer.version)
    )


def count_tokens(documents: DataFrame, tokenizer_files: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, the ``GROUP`` columns, and ``tokens`` and ``bytes`` counts for each document and tokenizer.

    Texts are not truncated, and nulls count as empty. Duplicate rows are each counted, and other columns are ignored.
    Each tokenizer runs in a separate pass, so that a worker holds one at a time. Empty input returns no rows.
    """
    byte_length = octet_length(null_to_empty("text")).cast("long")
    texts = documents.select(
        "doc_id", "source", "lang", byte_length.alias("bytes"), "text"
    )
    counts = (
        _count_with_tokenizer(texts, broadcast_tokenizer(documents.sparkSession, path))
        for path in tokenizer_files
    )
    return functools.reduce(DataFrame.union, counts)


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.selectExpr(
        *GROUP,
        f"{sign}L AS documents",
        f"{sign} * tokens AS tokens",
        f"{sign} * bytes AS bytes",
    )


def build_insert_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for inserted documents from their :func:`count_tokens` output."""
    return _to_signed_deltas(counts, 1)


def build_delete_deltas(counts: DataFrame) -> DataFrame:
    """Build deltas for deleted documents from their last committed counts."""
    return _to_signed_deltas(counts, -1)


def build_update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Build deltas from the old and new counts of documents whose text, source or language changed."""
    return build_delete_deltas(before).unionByName(build_insert_deltas(after))


class TokenLedger:
    """A directory of numbered commits, each storing a snapshot of the totals after one batch.

    A commit is written to a hidden staging directory, then atomically renamed to its sequence number and batch id. A
    batch is either both applied and recorded or neither, so retries are idempotent. Only one job may commit at a time.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def batches(self) -> list[str]:
        """Return the committed batch ids, oldest first."""
        file_system, ledger_path = get_hadoop_fs_and_path(self.spark, self.path)
        statuses = (
            file_system.listStatus(ledger_path)
            if file_system.exists(ledger_path)
            else []
        )
        names = sorted(status.getPath().getName() for status in statuses)
        return [
            unquote(match[1])
            for match in map(_COMMIT_NAME_PATTERN.fullmatch, names)
            if match
        ]

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return the totals after batch ``as_of`` (default: latest). A null source or language forms its own group."""
        batch_ids = self.batches()
        return self._totals_after(
            batch_ids if as_of is None else batch_ids[: batch_ids.index(as_of) + 1]
        )

    def commit(self, deltas: DataFrame, batch_id: str | int) -> bool:
        """Apply signed ``deltas`` to the totals and return True, or return False if the batch is already committed.

        The signature matches a ``foreachBatch`` callback. Each task pre-aggregates its deltas before the shuffle, so a
        hot source costs one row per task. Groups with no remaining documents are dropped. Raises
        :class:`UnbalancedBatchError` without committing if a total would be negative, or nonzero with no documents.
        """
        batch_ids = self.batches()
        if str(batch_id) in batch_ids:
            return False
        new_totals = (
            self._totals_after(batch_ids)
            .unionByName(deltas.select(*GROUP, *MEASURES))
            .groupBy(*GROUP)
            .agg(
                *(
                    expr(f"coalesce(sum({measure}), 0) AS {measure}")
                    for measure in MEASURES
                )
            )
            .filter("documents != 0 OR tokens != 0 OR bytes != 0")
        )
        observed, metrics = observe(
            new_totals,
            impossible=expr("count_if(documents <= 0 OR tokens < 0 OR bytes < 0)"),
        )
        staging_dir = f"{self.path}/_staging-{uuid.uuid4().hex}"
        file_system, staging_path = get_hadoop_fs_and_path(self.spark, staging_dir)
        try:
            observed.write.parquet(staging_dir)
            if metrics.get["impossible"]:
                raise UnbalancedBatchError(
                    f"batch {batch_id} overdraws {metrics.get['impossible']} groups"
                )
            _, commit_path = get_hadoop_fs_and_path(
                self.spark, self._folder([*batch_ids, str(batch_id)])
            )
            if self.batches() != batch_ids or not file_system.rename(
                staging_path, commit_path
            ):
                raise RuntimeError(
                    f"another job wrote to {self.path}; submit batch {batch_id} again"
                )
        finally:
            file_system.delete(staging_path, True)
        return True

    def _folder(self, batch_ids: Sequence[str]) -> str:
        return f"{self.path}/{len(batch_ids):012d}-{quote(batch_ids[-1], safe='')}"

    def _totals_after(self, batch_ids: Sequence[str]) -> DataFrame:
        if not batch_ids:
            return create_empty_dataframe(self.spark, TOTALS_SCHEMA)
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(self._folder(batch_ids))
