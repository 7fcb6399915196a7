"""Segmenting export markets by their baskets with k-means."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    arrays_zip,
    broadcast,
    col,
    count,
    get,
    inline,
    lit,
    transform,
    zeroifnull,
)

from tradeloom.learning.baskets import Baskets
from tradeloom.session import checkpoint, materialize
from tradeloom.storage.table import TableSpec

SEGMENT_CENTROIDS = TableSpec(
    "basket_segments", "segment int, countries bigint, product_id string, share double"
)

_BASKETS_PER_TASK = 100_000
_MIN_TASKS = 8


class Segments(NamedTuple):
    """Each country's segment and squared ``distance`` to its mean, and each segment's mean share of every product."""

    members: DataFrame
    means: DataFrame


def segment_markets(
    baskets: Baskets, segments: int = 8, starts: int = 2, max_iterations: int = 50
) -> Segments:
    """Divide the baskets into at most ``segments`` segments, keeping the best of several seeded starts.

    The starts sample by partition and position, so the baskets are laid out by country alone. The same baskets then
    give the same segments on any cluster.
    """
    codes = lit(baskets.codes).cast("array<string>")
    dense = transform(
        codes,
        lambda code: zeroifnull(get("shares", array_position("products", code) - 1)),
    )
    points = checkpoint(
        baskets.rows.repartition(
            max(_MIN_TASKS, math.ceil(baskets.countries / _BASKETS_PER_TASK)), "country"
        )
        .sortWithinPartitions("country")
        .withColumn("features", array_to_vector(dense))
        .selectExpr("country", "bigint(size(products)) AS products", "features")
    )
    if baskets.countries:
        fits = (
            KMeans(
                k=segments, seed=seed, maxIter=max_iterations, predictionCol="segment"
            ).fit(points)
            for seed in range(starts)
        )
        assigned = min(
            fits, key=lambda fit: round(fit.summary.trainingCost, 6)
        ).transform(points)
    else:
        assigned = points.withColumn("segment", lit(0))

    means = materialize(
        assigned.groupBy("segment").agg(
            count("*").alias("countries"),
            vector_to_array(Summarizer.mean(col("features"))).alias("mean"),
        )
    )
    distance = "aggregate(zip_with(basket, mean, (a, b) -> pow(a - b, 2)), 0D, (sum, term) -> sum + term)"
    return Segments(
        assigned.join(broadcast(means), "segment")
        .withColumn("basket", vector_to_array(col("features")))
        .selectExpr("country", "products", "segment", f"{distance} AS distance"),
        means.select(
            "segment",
            "countries",
            inline(arrays_zip(codes, "mean")).alias("product_id", "share"),
        ),
    )
