"""Predict product codes from label text, to validate or repair report labels with corrupt codes.

The model is naive Bayes over character n-grams. It is stored as a table of counts for every observed (n-gram, code)
pair, with no limit on vocabulary size. A label is scored by joining its n-grams to that table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    element_at,
    explode,
    expr,
    lit,
    log1p,
    size,
    struct,
    transform,
    translate,
    try_element_at,
    zeroifnull,
)

from tradeloom.functions.text import normalize_label, product_code, trim_space
from tradeloom.operators.joins import join_salted, join_aggregated
from tradeloom.operators.projection import with_evaluated
from tradeloom.session import materialize, materialize_with_metrics
from tradeloom.storage.table import TableSpec
from tradeloom.storage.warehouse import Warehouse

NGRAM_COUNTS = TableSpec(
    "label_classifier/pieces", "piece string, product_id string, examples bigint"
)
CODE_COUNTS = TableSpec(
    "label_classifier/codes", "product_id string, examples bigint, pieces bigint"
)
LABEL_AGREEMENT = TableSpec(
    "label_classifier/agreement", "labels bigint, agreeing bigint, agreement double"
)

# Overlapping character n-grams of this length are robust to typos and inflected word endings.
_NGRAM_SIZE = 5
_NGRAMS_SQL = f"""array_distinct(transform(
    sequence(1, greatest(length(wording) + 3 - {_NGRAM_SIZE}, 1)),
    start -> substr(concat('^', wording, ' '), start, {_NGRAM_SIZE})
))"""
_SMOOTHING = 0.01


def wording(label: Column | str) -> Column:
    """Normalise a label and strip its digits so that the product code does not leak into the features."""
    return trim_space(translate(normalize_label(label), "0123456789", ""))


def _with_label_text(df: DataFrame, label_col: str) -> DataFrame:
    return with_evaluated(df, wording=wording(label_col)).filter("wording != ''")


def train_classifier(subgroups_df: DataFrame, warehouse: Warehouse) -> None:
    """Count n-grams per ``product_id`` in the dictionary labels and save the counts to ``warehouse``."""
    distinct_df = (
        _with_label_text(subgroups_df, "subgroup")
        .select("wording", "product_id")
        .distinct()
    )
    training_df, metrics = materialize_with_metrics(
        distinct_df.selectExpr("product_id", f"{_NGRAMS_SQL} AS pieces"),
        rows=F.count("*"),
    )
    if not metrics["rows"]:
        raise ValueError("the dictionary has no worded product to learn from")
    count = F.count("*").alias("examples")
    ngrams_df = training_df.select("product_id", explode("pieces").alias("piece"))
    warehouse.table(NGRAM_COUNTS).replace(
        ngrams_df.groupBy("piece", "product_id").agg(count)
    )
    warehouse.table(CODE_COUNTS).replace(
        training_df.groupBy("product_id").agg(
            count, F.sum(size("pieces")).alias("pieces")
        )
    )


def _sum_ngram_weights(texts_df: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Build a map of code to total n-gram weight for each label text. The key '' counts its in-vocabulary n-grams."""
    ngrams_df = texts_df.selectExpr("wording", f"explode({_NGRAMS_SQL}) AS piece")
    return (
        join_salted(ngrams_df, weights_df, ["piece"])
        .selectExpr(
            "wording",
            "inline(array_append(weights, struct('' AS product_id, 1D AS weight)))",
        )
        .groupBy("wording", "product_id")
        .agg(F.sum(col("weight").cast("decimal(18, 9)")).cast("double").alias("weight"))
        .groupBy("wording")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(product_id, weight))) AS evidence"
            )
        )
    )


def classify_labels(warehouse: Warehouse, trade_raw_df: DataFrame) -> DataFrame:
    """Return the stated code, predicted code and confidence for each distinct product label.

    A code's log likelihood first treats all of the label's in-vocabulary n-grams as unseen, then adds a weight for
    each one observed with that code. Only per-code counts are collected to the driver, and two-character codes keep
    that result small.
    """
    weight = struct("product_id", log1p(col("examples") / _SMOOTHING).alias("weight"))
    by_ngram_df = (
        warehouse.read(NGRAM_COUNTS)
        .groupBy("piece")
        .agg(collect_list(weight).alias("weights"))
    )
    weights_df, vocab_metrics = materialize_with_metrics(by_ngram_df, size=F.count("*"))
    codes, example_counts, ngram_counts = map(
        list, zip(*sorted(warehouse.read(CODE_COUNTS).collect()))
    )
    log_priors = lit([math.log(count) for count in example_counts])
    log_unseen = lit(
        [
            -math.log(count / _SMOOTHING + vocab_metrics["size"])
            for count in ngram_counts
        ]
    )

    def get_weight(key: Column) -> Column:
        return zeroifnull(try_element_at("evidence", key))

    scores = transform(
        lit(codes),
        lambda code, i: log_priors[i]
        + get_weight(lit("")) * log_unseen[i]
        + get_weight(code),
    )
    labels_df = materialize(
        _with_label_text(trade_raw_df.select("product_name").distinct(), "product_name")
    )
    joined_df = join_aggregated(
        labels_df,
        _sum_ngram_weights(labels_df.select("wording").distinct(), weights_df),
        ["wording"],
        "left",
    )
    return with_evaluated(
        with_evaluated(joined_df, scores=scores), best=array_max("scores")
    ).select(
        "product_name",
        product_code("product_name").alias("stated_id"),
        element_at(lit(codes), expr("int(array_position(scores, best))")).alias(
            "predicted_id"
        ),
        expr(
            "1 / aggregate(scores, 0D, (total, score) -> total + exp(score - best)) AS confidence"
        ),
    )


def compute_code_agreement(
    warehouse: Warehouse, predictions_df: DataFrame
) -> DataFrame:
    """Compute how often predicted and stated codes agree, for labels starting with a known two-digit code."""
    codes_df = warehouse.read(CODE_COUNTS).selectExpr("product_id AS stated_id")
    evaluation_df = predictions_df.filter("product_name RLIKE '^[0-9]{2}'").join(
        codes_df, "stated_id", "left_semi"
    )
    return evaluation_df.selectExpr(
        "count(*) AS labels",
        "count_if(predicted_id = stated_id) AS agreeing",
        "try_divide(count_if(predicted_id = stated_id), count(*)) AS agreement",
    )
