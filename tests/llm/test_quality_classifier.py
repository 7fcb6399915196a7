"""Tests for the label model and the quality classifier trained on its labels."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import documents, make_edge_case_documents, prose
from tradeloom.llm.quality_classifier import (
    ABSTAIN,
    GOOD,
    QualityClassifier,
    fit_label_model,
    train_quality_classifier,
)
from tradeloom.llm.queries import quality_scores, read_corpus_table


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(5)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.5])
    true_labels = (rng.random((60_000, 1)) < 0.7).astype(int)
    votes = np.where(rng.random((60_000, 5)) < accuracies, true_labels, 1 - true_labels)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(Counter(map(tuple, votes.tolist())), 5)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.prior[GOOD] == pytest.approx(0.7, abs=0.02)


def keep_rate_by_label(scored_df, labels_df) -> dict[int, float]:
    return dict(
        scored_df.join(labels_df, "doc_id")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    corpus_df = read_corpus_table(spark, data_dir, "documents")
    labels_df = read_corpus_table(spark, data_dir, "labels")
    held_out_df = corpus_df.join(labels_df, "doc_id", "left_semi")
    classifier = train_quality_classifier(
        corpus_df.join(held_out_df, "text", "left_anti"), training_texts=500
    )
    keep_rates = keep_rate_by_label(classifier.score(held_out_df), labels_df)
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_query_scores_every_document(spark, tiny_dir):
    scored_df = quality_scores(spark, tiny_dir)
    assert (
        scored_df.filter("score BETWEEN 0 AND 1").count()
        == read_corpus_table(spark, tiny_dir, "documents").count()
    )
    keep_rates = keep_rate_by_label(
        scored_df, read_corpus_table(spark, tiny_dir, "labels")
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_save_and_load_preserves_scores(spark, tmp_path):
    weights = np.random.default_rng(1).normal(size=64).tolist()
    model = QualityClassifier(fit_label_model({(1, 1): 9, (0, 2): 3}, 2), 0.3, weights)
    model.save(spark, f"{tmp_path}/model.json")
    loaded_model = QualityClassifier.load(spark, f"{tmp_path}/model.json")
    docs = documents(spark, map(prose, range(3)))
    assert loaded_model.score(docs).collect() == model.score(docs).collect()
    assert (loaded_model.label_model.accuracies == model.label_model.accuracies).all()


def test_edge_case_rows(spark):
    edge_case_df = make_edge_case_documents(spark)
    scored_rows = train_quality_classifier(edge_case_df).score(edge_case_df).collect()
    assert [row.score for row in scored_rows if not (row.text or "").strip()] == [
        0.0
    ] * 4
    assert len({row.score for row in scored_rows if row.doc_id in (4, 5)}) == 1
    assert all(
        row.kept and row.features == "extra"
        for row in scored_rows
        if row.doc_id in (4, 5, 7)
    )


def test_empty_table(spark):
    classifier = train_quality_classifier(documents(spark, []))
    assert classifier.score(documents(spark, [])).collect() == []
    assert classifier.score(documents(spark, ["some words"])).first().score == 0.5
