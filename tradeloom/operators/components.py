"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The steps shorten paths geometrically and
never add edges. Each is a per-node min aggregation and a join, so a high-degree node is never collected in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from tradeloom.operators.joins import join_aggregated
from tradeloom.session import materialize_with_metrics


def _with_min_parent(edges: DataFrame, node_column: str) -> DataFrame:
    min_parents = edges.groupBy(col("child").alias(node_column)).agg(
        F.min("parent").alias("lowest")
    )
    return join_aggregated(edges, min_parents, [node_column], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Relink each child to the minimum parent of its parent, if there is one."""
    return _with_min_parent(edges, "parent").selectExpr(
        "child", "coalesce(lowest, parent) AS parent", "lowest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each child and its other parents to the child's minimum parent."""
    return _with_min_parent(edges, "child").selectExpr(
        "if(parent = lowest, child, parent) AS child",
        "lowest AS parent",
        "moved OR parent != lowest AS moved",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its ``component``, given edges in columns ``a`` and ``b``.

    The minimum nodes themselves have no output row.
    """
    edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS child", "least(a, b) AS parent", "true AS moved"
    )
    while True:
        distinct_edges = edges.groupBy("child", "parent").agg(
            F.max("moved").alias("moved")
        )
        edges, metrics = materialize_with_metrics(
            distinct_edges, moved=count_if("moved")
        )
        if not metrics["moved"]:
            return edges.selectExpr("child AS node", "parent AS component")
        edges = _small_star(_large_star(edges))
