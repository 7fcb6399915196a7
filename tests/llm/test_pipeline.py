"""Tests for the corpus pipeline. The password is a dummy value."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.llm.brute_force import hamming_components, find_secrets_by_regex, simhash
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support import assert_rows, run_sql, collect_tuples
from tradeloom.llm import settings
from tradeloom.llm.expected_sql import QUALITY_VERDICTS
from tradeloom.llm.queries import read_corpus_table
from tradeloom.session import materialize


def collect_stage_results(spark, docs) -> list[list[tuple]]:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""))
        assert name == "packing" or tuple(docs.columns) == corpus_pipeline.COLUMNS
        results.append(collect_tuples(docs))
    return results


def test_each_stage_consumes_previous_stage_output(spark, data_dir, tmp_path):
    corpus_df = read_corpus_table(spark, data_dir, "documents")
    filtered, deduped, redacted, mixed, segments = map(
        sorted, collect_stage_results(spark, corpus_df)
    )

    passing_ids = set(
        run_sql(data_dir, f"SELECT doc_id FROM ({QUALITY_VERDICTS}) WHERE kept")[
            "doc_id"
        ].to_pylist()
    )
    assert filtered == sorted(
        row for row in collect_tuples(corpus_df) if row[0] in passing_ids
    )
    assert deduped == [
        filtered[i]
        for i in sorted(
            set(hamming_components([simhash(row[1]) for row in filtered], 2))
        )
    ]
    assert len(deduped) < len(filtered) and redacted != deduped
    for before, after in zip(deduped, redacted, strict=True):
        assert not find_secrets_by_regex(after[1]) and after[4] == len(after[1])
        assert before == after or find_secrets_by_regex(before[1])
    assert set(mixed) < set(redacted) and len(set(mixed)) == len(mixed) > 0.7 * len(
        redacted
    )
    assert {segment[0] for segment in segments} == {row[0] for row in mixed}

    corpus_pipeline.main(["--tables", data_dir, "--output", f"{tmp_path}/sequences"])
    sequences_df = spark.read.parquet(f"{tmp_path}/sequences")
    assert_rows(
        sequences_df.selectExpr("explode(segment_lengths)"),
        [(segment[2],) for segment in segments],
    )
    assert sum(segment[2] for segment in segments) > 0.97 * 2048 * sequences_df.count()


def test_resume_reuses_checkpoints_unless_input_or_settings_change(
    spark, tmp_path, monkeypatch
):
    executed_exprs = []

    def resume_pipeline(last_expr: str) -> tuple[list[str], list[str]]:
        def make_stage(expr: str):
            def stage(spark, docs, sf_dir):
                executed_exprs.append(expr)
                return docs.selectExpr(f"{expr} AS text")

            return stage

        executed_exprs.clear()
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [("first", make_stage("upper(text)")), ("last", make_stage(last_expr))],
        )
        return (
            sorted(
                row.text
                for row in corpus_pipeline.resume(spark, tmp_path, work_dir).collect()
            ),
            executed_exprs,
        )

    work_dir = tmp_path / "work"
    documents(spark, ["ab"]).write.parquet(f"{tmp_path}/documents.parquet")
    with pytest.raises(Exception, match="lost"):
        resume_pipeline("text || raise_error('lost')")
    assert [path.name for path in work_dir.glob("*/*")] == ["1-first"]
    assert resume_pipeline("reverse(text)") == (["BA"], ["reverse(text)"])
    assert resume_pipeline("reverse(text)") == (["BA"], [])

    documents(spark, ["cd"]).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert resume_pipeline("reverse(text)") == (
        ["BA", "DC"],
        ["upper(text)", "reverse(text)"],
    )
    monkeypatch.setattr(settings, "MAX_BIT_DISTANCE", 3)
    assert resume_pipeline("reverse(text)") == (
        ["BA", "DC"],
        ["upper(text)", "reverse(text)"],
    )


def test_redaction_updates_n_chars(spark):
    redacted_df = corpus_pipeline.redact(
        spark, documents(spark, ["passwd=made-up-value-1 x"]), ""
    )
    assert_rows(redacted_df, [(0, "passwd=[REDACTED] x", "en", "web", 19)])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_every_stage_handles_edge_case_rows(spark, name, stage):
    assert 7 in {
        row.doc_id
        for row in stage(spark, make_edge_case_documents(spark), "").collect()
    }


def test_empty_table(spark):
    assert collect_stage_results(spark, documents(spark, [])) == [[]] * 5
