"""Exact top-k inner product search, using an index keyed by nearest pivot and distance to that pivot.

See Jagadish et al., "iDistance" (2005). The sorted index is split into buckets (the ``shelf`` column) whose size is
bounded even when many vectors share a pivot or are identical. Each query first probes its nearest bucket to get a score
threshold, which defines a search radius. Buckets outside that radius are then pruned by the triangle inequality. A task
loads one bucket at a time and streams its probes. Pruning works well on clustered vectors and poorly on uniform ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    forall,
    greatest,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tradeloom.llm.pivot_space import NO_SCORE, PivotSpace, PivotBucket, as_matrix
from tradeloom.operators.ordered import with_row_numbers, get_top_n_per_group
from tradeloom.session import materialize, materialize_with_metrics

_FEWEST_PIVOTS, _MOST_PIVOTS = 16, 512
_BUCKET_KEYS = ["pivot", "shelf"]


def _squared_norm(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` of floor(scale * x), so that scores are exact.

    Drops rows with a null ``vec_id`` or embedding, or with a component that is null, non-finite, or overflows
    64 bits after scaling. Returns only ``vec_id`` and ``vector``.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    is_valid = col("vec_id").isNotNull() & forall(scaled, lambda x: F.abs(x) < 2.0**63)
    vector = transform(scaled, lambda x: floor(x))
    return embeddings.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return get_top_n_per_group(
        vectors.select("vec_id", "vector"), ["vec_id"], ["vector"], 1
    ).drop("rank")


def _with_nearest_pivot(
    vectors: DataFrame, distance_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    def find_nearest_pivot(batch: pa.Array) -> pa.Array:
        distances = distance_fn(batch)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["pivot", "distance"]
        )

    key = arrow_udf(find_nearest_pivot, "pivot long, distance double")("vector")
    return vectors.withColumn("key", key).select("vec_id", "vector", "key.*")


def _split_batches_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split sorted batches wherever the bucket key or ``is_probe`` changes."""
    for batch in filter(len, batches):
        keys = np.column_stack(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in (*_BUCKET_KEYS, "is_probe")
            ]
        )
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in itertools.pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tuple(keys[start]), batch[start:end]


@dataclass(frozen=True)
class PivotIndex:
    """A vector index whose ``entries`` are keyed by pivot, bucket and distance.

    ``shelves`` holds each bucket's minimum (``inner``) and maximum (``outer``) distance to its pivot.
    """

    space: PivotSpace
    entries: DataFrame
    shelves: DataFrame
    max_k: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_k: int,
        shelf_rows: int = 8192,
        sample_rows: int = 8192,
    ) -> PivotIndex:
        """Index each ``vec_id`` and integer ``vector`` for searches of up to ``max_k`` results.

        Pivots are fitted on at most ``sample_rows`` vectors; the sample affects pruning but never the results.
        Identical vectors tie, so only their ``max_k`` + 1 smallest ids can be returned and the rest are not indexed.
        Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
        """
        vectors, metrics = materialize_with_metrics(
            get_top_n_per_group(
                _deduplicate_by_id(vectors), ["vector"], ["vec_id"], max_k + 1
            ).drop("rank"),
            count=count("*"),
            dimensions=F.max(size("vector")),
            longest=F.max(_squared_norm(col("vector"))),
        )
        sample = (
            vectors.orderBy(xxhash64("vec_id"))
            .limit(sample_rows)
            .toArrow()["vector"]
            .combine_chunks()
        )
        num_pivots = min(
            max(_FEWEST_PIVOTS, metrics["count"] // shelf_rows), _MOST_PIVOTS
        )
        space = PivotSpace.fit(
            as_matrix(sample, metrics["dimensions"] or 1),
            num_pivots,
            metrics["longest"] or 0.0,
        )

        keyed_vectors = materialize(_with_nearest_pivot(vectors, space.entry_distances))
        numbered_vectors = with_row_numbers(
            keyed_vectors, ["pivot", "distance", "vec_id"], "position"
        )
        entries = numbered_vectors.withColumn(
            "shelf", expr(f"div(position, {shelf_rows})")
        ).drop("position")
        bucket_bounds = entries.groupBy(*_BUCKET_KEYS).agg(
            F.min("distance").alias("inner"), F.max("distance").alias("outer")
        )
        return cls(space, entries, materialize(bucket_bounds), max_k)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top ``k`` inner products as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Queries have the same schema as the indexed vectors and never match their own id. Ties go to the smaller id.
        If there are fewer than ``k`` other vectors, all are returned; an empty index returns no rows. Scores are
        clamped to the 64-bit range.
        """
        if not 1 <= k <= self.max_k:
            raise ValueError(f"k must be from 1 to {self.max_k}")
        queries = materialize(_deduplicate_by_id(queries))
        initial_probes = materialize(self.nearest_shelves(queries))
        initial_matches = materialize(self._scan(initial_probes, k))
        thresholds = initial_matches.groupBy(col("query_id").alias("vec_id")).agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        searched_buckets = initial_probes.select(
            "vec_id", struct(*_BUCKET_KEYS).alias("searched")
        )
        bounded_queries = queries.join(thresholds, "vec_id", "left").join(
            searched_buckets, "vec_id", "left"
        )
        remaining_probes = self.shelves_in_reach(bounded_queries).filter(
            ~struct(*_BUCKET_KEYS).eqNullSafe(col("searched"))
        )
        matches = initial_matches.unionByName(self._scan(remaining_probes, k))
        top_k = get_top_n_per_group(matches, ["query_id"], [desc("score"), "vec_id"], k)
        return top_k.select("query_id", "rank", "vec_id", "score")

    def nearest_shelves(self, queries: DataFrame) -> DataFrame:
        """Pair each query with the bucket of its nearest pivot whose distance range is closest to its own distance."""
        keyed_queries = _with_nearest_pivot(
            queries, self.space.query_distances
        ).withColumn("floor", lit(NO_SCORE))
        return get_top_n_per_group(
            self._with_shelves(keyed_queries), ["vec_id"], ["gap", "shelf"], 1
        )

    def shelves_in_reach(self, queries: DataFrame) -> DataFrame:
        """Pair each query with every bucket that could meet its score threshold ``floor`` (all buckets if null)."""
        space = self.space
        max_distances = np.zeros(len(self.space.pivots))
        for pivot, max_distance in self.shelves.groupBy("pivot").max("outer").collect():
            max_distances[pivot] = max_distance

        def find_candidate_pivots(batch: pa.Array, thresholds: pa.Array) -> pa.Array:
            distances = space.query_distances(batch)
            radii = space.radii(
                as_matrix(batch, space.dimensions), thresholds.to_numpy()
            )
            rows, pivots = np.nonzero(distances - max_distances <= radii[:, None])
            fields = {
                "pivot": pivots,
                "distance": distances[rows, pivots],
                "radius": radii[rows],
            }
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            return pa.ListArray.from_arrays(
                offsets, pa.record_batch(fields).to_struct_array()
            )

        candidates_udf = arrow_udf(
            find_candidate_pivots,
            "array<struct<pivot: long, distance: double, radius: double>>",
        )
        bounded_queries = queries.withColumn("floor", coalesce("floor", lit(NO_SCORE)))
        return self._with_shelves(
            bounded_queries.select("*", inline(candidates_udf("vector", "floor")))
        ).filter("gap <= radius")

    def _with_shelves(self, queries: DataFrame) -> DataFrame:
        """Join queries to their pivot's buckets. ``gap`` is a lower bound on the distance to any vector in a bucket."""
        gap = greatest(col("inner") - col("distance"), col("distance") - col("outer"))
        return queries.join(self.shelves, "pivot").withColumn("gap", gap)

    def _scan(self, probes: DataFrame, k: int) -> DataFrame:
        space = self.space

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bucket = None
            for (*_, is_probe), runs in itertools.groupby(
                _split_batches_by_bucket(batches), key=lambda run: run[0]
            ):
                if is_probe:
                    yield from (bucket.search(batch, k) for _, batch in runs)
                else:
                    bucket = PivotBucket(
                        pa.Table.from_batches([batch for _, batch in runs]), space
                    )

        columns = [*_BUCKET_KEYS, "distance", "vec_id", "vector"]
        entries = self.entries.selectExpr(*columns, "0L AS floor", "false AS is_probe")
        entries_and_probes = entries.unionByName(
            probes.selectExpr(*columns, "floor", "true AS is_probe")
        )
        sorted_rows = entries_and_probes.repartition(
            *_BUCKET_KEYS
        ).sortWithinPartitions(*_BUCKET_KEYS, "is_probe", "distance")
        return sorted_rows.mapInArrow(
            scan_partition, "query_id long, vec_id long, score long"
        )
