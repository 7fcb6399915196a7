"""A weakly supervised quality classifier, trained without hand labels.

Overlapping labelling functions (LFs) vote on every document. Expectation-maximisation estimates each LF's accuracy from
their agreement (Dawid and Skene, 1979), and the posteriors become soft labels for a logistic regression on hashed word
features. That model needs no LFs at inference time, and also scores documents on which they abstain or disagree.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    get,
    inline,
    lit,
    pmod,
    size,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tradeloom.llm.columns import let, named_struct, words
from tradeloom.llm.quality_rules import compute_text_measures
from tradeloom.session import materialize, read_small_file, write_small_file

BAD, GOOD, ABSTAIN = 0, 1, 2

# Vote patterns are collected to the driver, and n labelling functions can produce up to 3^n of them.
MAX_LABELLING_FUNCTIONS = 12


class LabellingFunction(NamedTuple):
    """Votes good if a measure is within ``usual``, bad if it is outside ``tolerable``, and abstains in between.

    It also abstains on texts of fewer than ``min_words`` words, for which the measure is too noisy.
    """

    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 1


DEFAULT_LABELLING_FUNCTIONS = (
    LabellingFunction("stop_word_ratio", (0.1, 0.6), (0.05, 0.7), min_words=20),
    LabellingFunction("mean_word_length", (3.5, 7), (3, 8), min_words=20),
    LabellingFunction("sentence_line_ratio", (0.8, 1), (0.4, 1)),
    LabellingFunction("symbols_per_word", (0, 0.02), (0, 0.2)),
    LabellingFunction("repeat_word_ratio", (0, 0.25), (0, 0.5)),
    LabellingFunction("doubled_word_ratio", (0, 0.05), (0, 0.2)),
    LabellingFunction("upper_word_ratio", (0, 0.1), (0, 0.5)),
    LabellingFunction("letterless_word_ratio", (0, 0.1), (0, 0.3)),
)


def _apply_labelling_functions(lfs: Sequence[LabellingFunction]) -> Column:
    def vote(measures: Column, lf: LabellingFunction) -> Column:
        value = when(measures.n_words >= lf.min_words, measures[lf.measure])
        is_usual = value.between(*lf.usual)
        is_tolerable = value.between(*lf.tolerable)
        return when(is_usual, GOOD).when(~is_tolerable, BAD).otherwise(ABSTAIN)

    text_measures = compute_text_measures("text", [lf.measure for lf in lfs])
    return let(
        text_measures, lambda measures: array(*(vote(measures, lf) for lf in lfs))
    )


@dataclass(frozen=True)
class LabelModel:
    """Class priors and ``confusion[lf, class, vote]``, each LF's vote probabilities by class, excluding abstentions."""

    prior: np.ndarray
    confusion: np.ndarray

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labelling function when it does not abstain."""
        return self.confusion.diagonal(axis1=1, axis2=2) @ self.prior

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of ``GOOD`` and the log-likelihood ratio per LF and vote (0 for abstentions)."""
        log_ratios = np.log(self.confusion[:, GOOD] / self.confusion[:, BAD])
        return np.log(self.prior[GOOD] / self.prior[BAD]), np.pad(
            log_ratios, ((0, 0), (0, 1))
        )

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a document is good, given its votes."""
        prior_logit, log_ratios = self.log_odds()
        logit = sum(
            (lit(row.tolist())[votes[i]] for i, row in enumerate(log_ratios)),
            lit(float(prior_logit)),
        )
        return 1 / (1 + exp(-logit))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], num_lfs: int, tolerance: float = 1e-9
) -> LabelModel:
    """Fit the label model by expectation-maximisation on the document count of each vote pattern.

    A bad document seldom fails every LF, so instead of initialising by majority vote, each bad vote halves the initial
    probability of being good. Pseudocounts that favour correct votes keep every estimate above zero and prevent label
    switching.
    """
    votes = np.array(sorted(pattern_counts), np.int64).reshape(-1, num_lfs)
    counts = np.array(
        [pattern_counts[pattern] for pattern in sorted(pattern_counts)], np.float64
    )
    one_hot = np.eye(3)[votes]
    pseudocounts = np.array([[2.0, 0.5], [0.5, 2.0]])
    p_good = 0.5 ** (votes == BAD).sum(axis=1)
    for _ in range(1000):
        weights = np.stack([1 - p_good, p_good], axis=1) * counts[:, None]
        vote_counts = (
            np.einsum("pc,plv->lcv", weights, one_hot[:, :, :ABSTAIN]) + pseudocounts
        )
        model = LabelModel(
            (weights.sum(axis=0) + 0.5) / (counts.sum() + 1),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        prior_logit, log_ratios = model.log_odds()
        prev_p_good = p_good
        p_good = 1 / (
            1 + np.exp(-prior_logit - np.einsum("plv,lv->p", one_hot, log_ratios))
        )
        if np.allclose(p_good, prev_p_good, rtol=0, atol=tolerance):
            break
    return model


def _hash_terms() -> Column:
    """Hash each word and add a backoff term for rare words: 0 if it repeats the previous word, else its suffix hash."""

    def hash_with_backoff(tokens: Column) -> Column:
        def get_backoff_term(word: Column, i: Column) -> Column:
            return when(word == get(tokens, i - 1), 0).otherwise(
                F.hash(substring(word, -2, 2))
            )

        return concat(
            transform(tokens, lambda word: F.hash(word)),
            transform(tokens, get_backoff_term),
        )

    return let(words("text"), hash_with_backoff)


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    """Add ``features``, the L1-normalised hashed term frequencies of ``terms``."""
    tf_df = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=num_features
    ).transform(df)
    return Normalizer(p=1.0, inputCol="counts", outputCol="features").transform(tf_df)


@dataclass(frozen=True)
class QualityClassifier:
    """A label model and the linear model trained on its soft labels: an intercept and one weight per hash bucket."""

    label_model: LabelModel
    intercept: float
    weights: Sequence[float]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON file, so that later batches can be scored with the same weights."""
        fields = {
            "prior": self.label_model.prior.tolist(),
            "confusion": self.label_model.confusion.tolist(),
            "intercept": self.intercept,
            "weights": list(self.weights),
        }
        write_small_file(spark, path, json.dumps(fields).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a model written by :meth:`save`."""
        fields = json.loads(read_small_file(spark, path))
        label_model = LabelModel(
            np.array(fields["prior"]), np.array(fields["confusion"])
        )
        return cls(label_model, fields["intercept"], fields["weights"])

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score``, the probability of being good, and ``kept``, replacing any columns of those names.

        A text that is null or has no words scores 0. ``threshold`` is inclusive. Texts are not truncated, duplicate
        rows get the same score, and empty input gives empty output. Scoring is one projection of built-in expressions.
        """
        weights = from_json(lit(json.dumps(list(self.weights))), "array<double>")

        def add_weight(acc: Column, term: Column) -> Column:
            # This matches HashingTF, which buckets integers with the same Murmur3 hash.
            return acc + weights[pmod(F.hash(term), lit(len(self.weights)))]

        mean = let(
            _hash_terms(),
            lambda terms: try_divide(
                aggregate(terms, lit(0.0), add_weight), size(terms)
            ),
        )
        score = coalesce(1 / (1 + exp(-self.intercept - mean)), lit(0.0))
        return documents.withColumn("score", score).withColumn(
            "kept", col("score") >= threshold
        )


def train_quality_classifier(
    documents: DataFrame,
    lfs: Sequence[LabellingFunction] = DEFAULT_LABELLING_FUNCTIONS,
    training_texts: int = 10_000,
    num_features: int = 1 << 10,
    regularization: float = 1e-5,
) -> QualityClassifier:
    """Fit the label model on all documents, and the logistic regression on at most ``training_texts`` of them.

    The sample is the distinct texts with the smallest hashes, so it is independent of partitioning and duplicates.
    Texts without words are excluded from the sample. If the sample is empty, all weights are 0.
    """
    if not 0 < len(lfs) <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"between 1 and {MAX_LABELLING_FUNCTIONS} labellers are needed"
        )
    texts = documents.select(
        "text", when(col("text").rlike(r"\S"), xxhash64("text")).alias("draw")
    )
    votes_df = materialize(
        texts.select("draw", _apply_labelling_functions(lfs).alias("votes"))
    )
    pattern_counts = {
        tuple(votes): count
        for votes, count in votes_df.groupBy("votes").count().collect()
    }
    label_model = fit_label_model(pattern_counts, len(lfs))

    sampled_votes = materialize(
        votes_df.filter("draw IS NOT NULL")
        .distinct()
        .orderBy("draw")
        .limit(training_texts)
    )
    if sampled_votes.isEmpty():
        return QualityClassifier(label_model, 0.0, [0.0] * num_features)
    soft_labels = sampled_votes.select(
        "draw", label_model.posterior(col("votes")).alias("good")
    )
    sample = materialize(texts.join(broadcast(soft_labels), "draw").distinct())
    weighted_labels = array(
        named_struct(label=lit(float(BAD)), weight=1 - col("good")),
        named_struct(label=lit(float(GOOD)), weight=col("good")),
    )
    features = _with_features(
        sample.select("good", _hash_terms().alias("terms")), num_features
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=regularization, standardization=False, maxIter=30
    )
    model = regression.fit(features.select("features", inline(weighted_labels)))
    return QualityClassifier(
        label_model, model.intercept, model.coefficients.toArray().tolist()
    )
