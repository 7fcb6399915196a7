"""Iterative algorithms on the country-by-product matrix: RAS balancing and PageRank.

The cells are cached once, partitioned by country. A country has at most one cell per two-character product code, so
per-country sums use window functions that need no further shuffle. Each iteration shuffles only partial sums per
product. The per-product vector is materialized to shared scratch storage, which truncates the lineage and gives the
planner size statistics: the vector is broadcast if small and shuffled otherwise.
"""

from __future__ import annotations

import contextlib
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, lit

from tradeloom.session import materialize, materialize_with_metrics

_CELLS_PER_TASK = 2_000_000


@contextlib.contextmanager
def _repartition_and_cache(
    cells: DataFrame, keys: Sequence[str]
) -> Iterator[DataFrame]:
    """Repartition by ``keys``, sized by row count, and cache. Lost partitions are recomputed from a scratch table."""
    spark = cells.sparkSession
    materialized_df, metrics = materialize_with_metrics(cells, cells=count("*"))
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(metrics["cells"] / _CELLS_PER_TASK),
    )
    cached_df = (
        materialized_df.repartition(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        yield cached_df
    finally:
        cached_df.unpersist()


def balance_matrix(yearly_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each year's exports by country and product from the previous year's matrix and the current totals.

    Uses the RAS method (iterative proportional fitting): the previous year's cells are scaled alternately to the
    current country and product totals. A gap between ``actual`` and ``estimate`` indicates a shift in trade.
    """
    country_keys = ["year", "country"]
    product_keys = ["year", "product_id"]
    prev_year_window = (
        Window.partitionBy("country", "product_id").orderBy("year").rangeBetween(-1, -1)
    )
    with_prior_df = (
        yearly_df.filter("exports > 0")
        .withColumn("prior", F.max("exports").over(prev_year_window).cast("double"))
        .filter("prior IS NOT NULL")
        .selectExpr(
            "year",
            "country",
            "product_id",
            "exports AS actual",
            "double(exports) AS target",
            "prior",
        )
    )
    country_window = Window.partitionBy(*country_keys)

    def scale_to_country_totals(factor_col: str) -> Column:
        scaled_prior = col("prior") * col(factor_col)
        return (
            scaled_prior
            * F.sum("target").over(country_window)
            / F.sum(scaled_prior).over(country_window)
        )

    country_scaled_estimate = scale_to_country_totals("factor")
    product_factor_aggs = [
        expr("first(factor) AS old_factor"),
        expr("first(factor) * sum(target) / sum(estimate) AS factor"),
    ]
    with _repartition_and_cache(with_prior_df, country_keys) as cells_df:
        scaled_df = cells_df.withColumn("factor", lit(1.0))
        for _ in range(iterations):
            factors_df = (
                scaled_df.withColumn("estimate", country_scaled_estimate)
                .groupBy(*product_keys)
                .agg(*product_factor_aggs)
            )
            scaled_df = cells_df.join(materialize(factors_df), product_keys)
        estimate = scale_to_country_totals("old_factor") * expr("factor / old_factor")
        return materialize(
            scaled_df.select(
                "year", "country", "product_id", "actual", estimate.alias("estimate")
            )
        )


def compute_pagerank(
    yearly_df: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank for countries and products, with edges weighted by turnover across all years.

    The graph is bipartite, so one pass over the edges performs two iterations: from products to countries and back.
    Even and odd iterations form independent sequences, and each pass updates both.
    """
    if iterations < 2 or iterations % 2:
        raise ValueError("iterations must be even and positive")
    turnover_df = (
        yearly_df.groupBy("country", "product_id")
        .agg(expr("double(sum(exports + imports)) AS weight"))
        .filter("weight > 0")
    )
    country_window = Window.partitionBy("country")
    degree = count("*").alias("degree")
    country_share = col("country_share")
    product_share = col("weight") / col("product_weight")

    with _repartition_and_cache(turnover_df, ["country"]) as cached_df:
        (num_nodes,) = cached_df.selectExpr(
            "count(DISTINCT country) + count(DISTINCT product_id)"
        ).first()
        initial_score = 1 / max(num_nodes, 1)

        def update_product_score(country_score: Column) -> Column:
            return (1 - damping) * initial_score + damping * F.sum(
                country_score * country_share
            )

        def update_country_score(product_score: Column) -> Column:
            return (1 - damping) * initial_score + damping * F.sum(
                product_score * product_share
            ).over(country_window)

        def aggregate_product_scores(
            df: DataFrame, even: Column, odd: Column
        ) -> DataFrame:
            product_weight = F.sum("weight").alias("product_weight")
            return df.groupBy("product_id").agg(
                degree, product_weight, even.alias("even"), odd.alias("odd")
            )

        edges_df = cached_df.withColumn(
            "country_share", col("weight") / F.sum("weight").over(country_window)
        )
        products_df = aggregate_product_scores(
            edges_df,
            even=lit(initial_score),
            odd=update_product_score(lit(initial_score)),
        )
        country_updates = {
            "country_odd": update_country_score(col("even")),
            "country_even": update_country_score(col("odd")),
        }
        product_updates = {
            "even": update_product_score(col("country_odd")),
            "odd": update_product_score(col("country_even")),
        }
        for _ in range(iterations // 2):
            scored_edges_df = edges_df.join(
                materialize(products_df), "product_id"
            ).withColumns(country_updates)
            products_df = aggregate_product_scores(scored_edges_df, **product_updates)

        countries_df = scored_edges_df.groupBy("country").agg(
            degree, first("country_even").alias("score")
        )
        return materialize(
            countries_df.selectExpr(
                "'country' AS node_kind", "country AS node", "degree", "score"
            ).union(products_df.selectExpr("'product'", "product_id", "degree", "even"))
        )
