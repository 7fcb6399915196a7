"""Tests for token totals maintained incrementally from signed deltas."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tests.llm.brute_force import group_by_key
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import assert_rows
from tradeloom.llm.queries import read_corpus_table, token_totals
from tradeloom.llm.secret_scan import redact_secrets
from tradeloom.llm.settings import COUNTED_TOKENIZERS, TOKENIZER
from tradeloom.llm.token_ledger import (
    TOTALS_SCHEMA,
    TokenLedger,
    UnbalancedBatchError,
    count_tokens,
    build_delete_deltas,
    build_insert_deltas,
    build_update_deltas,
)
from tradeloom.llm.tokens import broadcast_tokenizer, tokenizer_path
from tradeloom.session import create_local_dataframe


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, f"{tmp_path}/ledger")


def counts(spark, *rows):
    df = create_local_dataframe(
        spark, rows, "source string, lang string, tokens long, bytes long"
    )
    return df.selectExpr("*", "'v1' AS tokenizer_version")


def recompute_totals(spark, rows, tokenizer_names):
    """Recompute totals from scratch. Each row must start with id, text, language and source."""
    for path in map(tokenizer_path, tokenizer_names):
        tokenizer = Tokenizer.from_file(path)
        version = broadcast_tokenizer(spark, path).version
        for group_key, group_rows in group_by_key(
            rows, lambda row: (row[3], row[2])
        ).items():
            texts = [row[1] or "" for row in group_rows]
            token_count = sum(
                map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            )
            yield *group_key, version, len(texts), token_count, len(
                "".join(texts).encode()
            )


def test_commit_applies_inserts_updates_and_deletes_idempotently(spark, ledger):
    inserts_df = build_insert_deltas(
        counts(spark, ("a", "en", 10, 40), ("a", "en", 5, 20), ("b", None, 7, 30))
    )
    updates_df = build_update_deltas(
        counts(spark, ("a", "en", 5, 20)), counts(spark, ("a", "de", 6, 21))
    )
    assert ledger.commit(inserts_df, "day 1/a:*")
    assert ledger.commit(
        updates_df.unionByName(build_delete_deltas(counts(spark, ("b", None, 7, 30)))),
        2,
    )
    assert not ledger.commit(inserts_df, "day 1/a:*") and not TokenLedger(
        spark, ledger.path
    ).commit(updates_df, "2")
    assert ledger.batches() == ["day 1/a:*", "2"]
    assert_rows(
        ledger.totals(), [("a", "en", "v1", 1, 10, 40), ("a", "de", "v1", 1, 6, 21)]
    )
    assert_rows(
        ledger.totals(as_of="day 1/a:*"),
        [("a", "en", "v1", 2, 15, 60), ("b", None, "v1", 1, 7, 30)],
    )


def test_failed_commit_leaves_no_files_and_can_be_retried(spark, ledger, tmp_path):
    counts_df = counts(spark, ("a", "en", 10, 40))
    with pytest.raises(UnbalancedBatchError):
        ledger.commit(build_delete_deltas(counts_df), "only")
    with pytest.raises(Exception, match="lost"):
        ledger.commit(
            build_insert_deltas(counts_df)
            .repartition(2)
            .filter("raise_error('lost') IS NULL"),
            "only",
        )
    assert ledger.batches() == [] and not list(tmp_path.glob("ledger/*"))
    assert ledger.commit(build_insert_deltas(counts_df), "only")
    assert_rows(ledger.totals(), [("a", "en", "v1", 1, 10, 40)])


def test_replayed_micro_batches_are_counted_exactly_once(spark, ledger, tmp_path):
    for token_count in (3, 4):
        build_insert_deltas(counts(spark, ("a", "en", token_count, 9))).coalesce(
            1
        ).write.mode("append").parquet(f"{tmp_path}/deltas")
    for attempt in ("first", "replay"):
        stream_df = (
            spark.readStream.schema(TOTALS_SCHEMA)
            .option("maxFilesPerTrigger", 1)
            .parquet(f"{tmp_path}/deltas")
        )
        writer = stream_df.writeStream.foreachBatch(ledger.commit).option(
            "checkpointLocation", f"{tmp_path}/{attempt}"
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert_rows(ledger.totals(), [("a", "en", "v1", 2, 7, 18)])


def test_token_totals_query_matches_recount_of_cleaned_corpus(spark, data_dir):
    toxic_df = read_corpus_table(spark, data_dir, "labels").filter("toxic = 1")
    non_toxic_df = read_corpus_table(spark, data_dir, "documents").join(
        toxic_df, "doc_id", "left_anti"
    )
    assert_rows(
        token_totals(spark, data_dir),
        recompute_totals(
            spark, redact_secrets(non_toxic_df).collect(), COUNTED_TOKENIZERS
        ),
    )


def test_commit_handles_edge_case_rows_and_empty_batch(spark, ledger):
    assert ledger.commit(
        build_insert_deltas(
            count_tokens(documents(spark, []), [tokenizer_path(TOKENIZER)])
        ),
        "empty",
    )
    assert_rows(ledger.totals(), [])
    ledger.commit(
        build_insert_deltas(
            count_tokens(make_edge_case_documents(spark), [tokenizer_path(TOKENIZER)])
        ),
        "odd",
    )
    assert_rows(ledger.totals(), recompute_totals(spark, EDGE_CASE_ROWS, [TOKENIZER]))
