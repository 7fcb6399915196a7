"""Approximate nearest-neighbour search over export markets, using an inverted file (IVF) index.

Each basket is assigned to the cell of its nearest centroid, and only its few nearest cells are searched for a match.
The cells are concatenated and split into equal-sized shards, so a skewed cell is spread across several tasks.

The search measures its own recall: a fixed number of probe countries is compared exactly with all others, and more
cells are searched until almost all probes have a match within tolerance of the best. Searching every cell is exact, so
the loop always terminates. A basket whose match cannot improve by more than the tolerance is excluded from later
rounds, which keeps the work linear for a large group of near-duplicates.
"""

from __future__ import annotations

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from tradeloom.learning import cosine
from tradeloom.learning.baskets import Baskets
from tradeloom.session import (
    create_local_dataframe,
    materialize,
    materialize_with_metrics,
)

# Pickle the helper module by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(cosine)

_PROBE_GROWTH_FACTOR = 4


class _IvfIndex:
    """An inverted file index that assigns each basket a single cell (in ``cells``) and a ``shard``."""

    def __init__(self, baskets: Baskets, centres: np.ndarray, shard_rows: int) -> None:
        self._baskets = baskets
        self._centres = centres
        self._shard_rows = shard_rows
        assignments_df = materialize(
            baskets.rows.withColumn("cells", self._nearest_cells(1))
        )
        cell_sizes = dict(assignments_df.groupBy(expr("cells[0]")).count().collect())
        offsets = itertools.accumulate(
            (cell_sizes.get(cell, 1) for cell in range(len(centres))), initial=0
        )
        self._bounds = f"array({', '.join(f'{offset}L' for offset in offsets)})"
        cell_start = f"{self._bounds}[cells[0]]"
        cell_end = f"{self._bounds}[cells[0] + 1]"
        position = f"{cell_start} + pmod(xxhash64(country), {cell_end} - {cell_start})"
        self.members = assignments_df.withColumn(
            "shard", expr(f"({position}) DIV {shard_rows}")
        )

    def search(self, queries_df: DataFrame, num_cells: int, at_home: bool) -> DataFrame:
        """Find matches in each query's ``num_cells`` nearest cells. With ``at_home``, search only its own shard."""
        first_row = f"{self._bounds}[cell]"
        last_row = f"({self._bounds}[cell + 1] - 1)"
        cell_shards = f"sequence({first_row} DIV {self._shard_rows}, {last_row} DIV {self._shard_rows})"
        shards = (
            "array(shard)"
            if at_home
            else f"array_distinct(flatten(transform(cells, cell -> {cell_shards})))"
        )
        routed_df = queries_df.withColumn("cells", self._nearest_cells(num_cells))
        routed_df = routed_df.withColumn("shard", explode(expr(shards))).withColumn(
            "turn", expr("2 * shard + 1")
        )
        combined_df = self.members.withColumn("turn", expr("2 * shard")).unionByName(
            routed_df
        )
        match_fn = functools.partial(cosine.match_in_shards, codes=self._baskets.codes)
        return (
            combined_df.repartition("shard")
            .sortWithinPartitions("turn")
            .mapInArrow(match_fn, cosine.MATCHES)
        )

    def _nearest_cells(self, count: int) -> Column:
        to_unit_vectors = functools.partial(
            cosine.unit_vectors, codes=self._baskets.codes
        )
        find_cells = functools.partial(
            cosine.nearest_cells,
            centres=self._centres,
            count=min(count, len(self._centres)),
        )

        def rank_cells(products: pa.Array, shares: pa.Array) -> pa.Array:
            return find_cells(to_unit_vectors(products, shares))

        return arrow_udf(rank_cells, "array<int>")("products", "shares")


def _select_best_matches(matches_df: DataFrame) -> DataFrame:
    best_df = matches_df.groupBy("country").agg(
        F.max(struct("similarity", "neighbour")).alias("best")
    )
    return best_df.select("country", "best.neighbour", "best.similarity")


def find_nearest_markets(
    baskets: Baskets,
    tolerance: float = 0.02,
    recall: float = 0.96,
    probes: int = 400,
    block: int = 128,
    shard_rows: int = 4096,
    sample_rows: int = 8192,
) -> DataFrame:
    """Return each country's approximate nearest ``neighbour`` and the exact cosine ``similarity`` of their baskets.

    For roughly a ``recall`` fraction of countries or more, the match is within ``tolerance`` of the best similarity.
    A cell holds about ``block`` baskets. Centroids are fitted on at most ``sample_rows`` baskets, with at least four
    baskets per centroid.
    """
    if baskets.countries < 2:
        return create_local_dataframe(baskets.rows.sparkSession, [], cosine.MATCHES)
    single_cell_df = baskets.rows.withColumn("cells", array(lit(0)))
    sample_df = single_cell_df.orderBy(xxhash64("country")).limit(sample_rows + probes)
    sample = sample_df.toArrow().combine_chunks().to_batches()[0]
    match_fn = functools.partial(
        cosine.match_all,
        codes=baskets.codes,
        probes=pa.concat_batches([sample[-probes:]]),
    )
    exact_scores = dict(
        single_cell_df.mapInArrow(match_fn, cosine.MATCHES)
        .groupBy("country")
        .max("similarity")
        .collect()
    )

    # Centroids are initialised from the start of the sample, so taking probes from there would overestimate recall.
    vectors = cosine.unit_vectors(sample["products"], sample["shares"], baskets.codes)[
        :sample_rows
    ]
    centroids = cosine.fit_centroids(
        vectors, math.ceil(min(baskets.countries / block, sample_rows / 4))
    )
    index = _IvfIndex(baskets, centroids, shard_rows)
    matches_df = index.search(index.members, _PROBE_GROWTH_FACTOR, at_home=True)
    num_cells = _PROBE_GROWTH_FACTOR
    is_exact = False
    while True:
        best_df, metrics = materialize_with_metrics(
            _select_best_matches(matches_df), countries=F.count("*")
        )
        probe_scores = (
            best_df.filter(col("country").isin(*exact_scores))
            .select("country", "similarity")
            .collect()
        )
        num_recalled = sum(
            exact_scores[country] - score <= tolerance
            for country, score in probe_scores
        )
        if is_exact or (
            metrics["countries"] == baskets.countries
            and num_recalled >= recall * len(exact_scores)
        ):
            return best_df
        num_cells *= _PROBE_GROWTH_FACTOR
        pending_df = index.members.join(
            best_df.filter(col("similarity") >= 1 - tolerance), "country", "left_anti"
        )
        matches_df = best_df.union(index.search(pending_df, num_cells, at_home=False))
        is_exact = num_cells >= len(centroids)
