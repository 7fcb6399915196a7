"""Country alias maintenance: match report labels, suggest fuzzy matches and cluster ids that share an alias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tradeloom.functions.text import is_not_in, normalize_label
from tradeloom.operators.components import connected_components
from tradeloom.operators.joins import join_aggregated
from tradeloom.operators.ordered import get_top_n_per_group
from tradeloom.operators.spelling import find_fuzzy_matches
from tradeloom.quality.reconciliation import COUNTRY_LABEL
from tradeloom.session import materialize
from tradeloom.vocabulary import MISCELLANEOUS_LABEL, TOTAL_LABEL


def _normalize_aliases(aliases: DataFrame) -> DataFrame:
    non_null_aliases = aliases.filter("name_for_stg IS NOT NULL")
    return non_null_aliases.select(
        normalize_label("name_for_stg").alias("spelling"), "country_id"
    ).distinct()


def match_labels(trade_raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Match the reports' country labels to aliases, classifying each as ``exact``, ``normalised`` or ``none``.

    A label is ambiguous if ``candidates`` exceeds one; the lowest ``country_id`` is then returned.
    """
    labels = (
        trade_raw.groupBy(expr(COUNTRY_LABEL).alias("label"))
        .agg(F.count("*").alias("row_count"))
        .filter(is_not_in("label", ["", TOTAL_LABEL, MISCELLANEOUS_LABEL]))
    )
    match_sql = "struct(count(DISTINCT country_id) AS candidates, min(country_id) AS country_id)"
    exact_lookup = aliases.groupBy(col("name_for_stg").alias("label")).agg(
        expr(f"{match_sql} AS exact")
    )
    normalized_lookup = (
        _normalize_aliases(aliases)
        .groupBy("spelling")
        .agg(expr(f"{match_sql} AS loose"))
    )
    return (
        labels.join(exact_lookup, "label", "left")
        .withColumn("spelling", normalize_label("label"))
        .join(normalized_lookup, "spelling", "left")
        .selectExpr(
            "label",
            "row_count",
            "CASE WHEN exact IS NOT NULL THEN 'exact' WHEN loose IS NOT NULL THEN 'normalised' ELSE 'none' END"
            " AS match_kind",
            "coalesce(exact.candidates, loose.candidates, 0) AS candidates",
            "coalesce(exact.country_id, loose.country_id) AS country_id",
        )
    )


def suggest_countries(
    matches: DataFrame, aliases: DataFrame, count: int = 3
) -> DataFrame:
    """Return the ``count`` nearest countries within two edits of each label left unmatched by :func:`match_labels`."""
    unmatched_df = matches.filter("match_kind = 'none'")
    unmatched_labels = materialize(
        unmatched_df.select("label", normalize_label("label").alias("wanted"))
    )
    # Ties are broken by lowest id, so only the first `count` ids of an alias can ever be suggested.
    known_aliases = get_top_n_per_group(
        _normalize_aliases(aliases), ["spelling"], ["country_id"], count
    )
    known_aliases = materialize(
        known_aliases.selectExpr("spelling AS known", "country_id")
    )
    distances = (
        find_fuzzy_matches(
            unmatched_labels.select("wanted"), known_aliases.select("known")
        )
        .join(known_aliases, "known")
        .groupBy("wanted", "country_id")
        .agg(F.min("distance").alias("distance"))
    )
    nearest = get_top_n_per_group(
        distances, ["wanted"], ["distance", "country_id"], count
    )
    return join_aggregated(unmatched_labels, nearest, ["wanted"]).select(
        "label", "rank", "country_id", "distance"
    )


def find_identity_clusters(aliases: DataFrame, countries: DataFrame) -> DataFrame:
    """Cluster country ids connected transitively by shared aliases, such as former territories and their successors.

    Each id is linked only to the lowest id with the same alias, which gives the same components as linking all pairs.
    """
    names = aliases.select("country_id", "name_for_stg").union(
        countries.select("country_id", "name_for_stg")
    )
    normalized_names = _normalize_aliases(names).filter("spelling != ''")
    min_ids = normalized_names.groupBy("spelling").agg(F.min("country_id").alias("b"))
    edges = join_aggregated(normalized_names, min_ids, ["spelling"]).selectExpr(
        "country_id AS a", "b"
    )
    members = (
        names.select("country_id")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "country_id"),
            "country_id",
            "left",
        )
        .selectExpr("country_id", "coalesce(component, country_id) AS cluster_id")
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return join_aggregated(members, cluster_sizes, ["cluster_id"]).select(
        "country_id", "cluster_id", "cluster_size"
    )
