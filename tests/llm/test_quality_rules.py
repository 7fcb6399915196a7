"""Tests for the quality rules. The low-quality texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.brute_force import words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_edge_case_documents,
    get_physical_plan,
    prose,
)
from tests.support import assert_matches_sql, assert_rows, collect_tuples
from tradeloom.llm.expected_sql import QUALITY_VERDICTS
from tradeloom.llm.quality_rules import (
    Rule,
    compile_rules,
    apply_quality_rules,
    filter_by_quality,
)
from tradeloom.llm.queries import quality_verdicts, read_corpus_table
from tradeloom.session import create_local_dataframe

BASIC_METRIC_COLUMNS = [
    f"quality.measures.{name}"
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
]


def compute_basic_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_indices = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_indices),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    fragments = [*"ab|\U0001f600\xa0\x85 \t\x0b\x0c\r\n\n    ", "a b a "]
    texts = [
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)),
    ]
    result_df = apply_quality_rules(documents(spark, texts))
    assert_rows(
        result_df.select("doc_id", *BASIC_METRIC_COLUMNS),
        [(doc_id, *compute_basic_counts(text)) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_flags_only_its_own_violation(spark):
    clean_text = prose(1)
    failing_texts = {
        "too_short": prose(1, 49),
        "odd_word_length": clean_text + " " + "x" * 2000,
        "many_symbols": clean_text + " a" + "#" * 13,
        "few_letters": clean_text + " " + " ".join(map(str, range(1000, 1060))),
        "shouting": clean_text + " " + prose(2, 130).upper(),
        "few_stop_words": clean_text.replace(" ", "x ").replace("\n", "x\n"),
        "repeated_phrases": f"{clean_text} {clean_text}".replace("\n", " "),
        "repeated_lines": clean_text + "\nMenu" * 7,
        "bullet_list": "- " + clean_text.replace("\n", "\n • "),
        "cut_lines": clean_text.replace("\n", ".. \r\n"),
    }
    result_df = apply_quality_rules(
        documents(
            spark,
            [
                *failing_texts.values(),
                clean_text,
                prose(1, 50),
                clean_text + " a" + "#" * 12,
            ],
        )
    )
    verdicts = [
        (row.quality.failed_rules, row.quality.kept)
        for row in result_df.orderBy("doc_id").collect()
    ]
    assert verdicts == [([name], False) for name in failing_texts] + [([], True)] * 3


def test_rules_can_be_loaded_from_table(spark):
    schema = "name string, measure string, minimum double, maximum double, languages array<string>"
    rules_df = create_local_dataframe(
        spark,
        [("size", "n_words", 2, 3, None), ("german", "n_lines", 9, None, ["de"])],
        schema,
    )
    docs = documents(spark, ["a", "a b", "a b c", "a b c d"])
    assert_rows(
        filter_by_quality(docs, rules_df.collect()).select("text"),
        [("a b",), ("a b c",)],
    )
    assert filter_by_quality(docs, []).count() == 4
    with pytest.raises(ValueError, match="unknown measure"):
        compile_rules([Rule("typo", "n_wrods", 1, None)])


def test_query_matches_reference_sql_without_shuffle_or_udf(spark, data_dir):
    verdicts_df = quality_verdicts(spark, data_dir)
    assert_matches_sql(verdicts_df, data_dir, QUALITY_VERDICTS)
    assert not re.search("Exchange|Python|Generate|UDF", get_physical_plan(verdicts_df))


def test_verdicts_agree_with_manual_labels(spark, data_dir):
    labelled_df = quality_verdicts(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    eligible_df = labelled_df.filter("n_words >= 50").selectExpr("quality", "int(kept)")
    keep_rates = dict(eligible_df.groupBy("quality").avg("kept").collect())
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.02


def test_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark)
    assert_rows(
        apply_quality_rules(edge_case_df).select("doc_id", *BASIC_METRIC_COLUMNS),
        [(row[0], *compute_basic_counts(row[1])) for row in EDGE_CASE_ROWS],
    )
    assert_rows(
        filter_by_quality(edge_case_df),
        [row for row in collect_tuples(edge_case_df) if len(words(row[1])) >= 50],
    )


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
