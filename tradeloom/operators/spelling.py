"""An exact edit-distance join that uses blocking keys to avoid comparing all pairs.

Each string is split into segments. Two edits change at most two segments, so omitting each pair of segments in turn
yields blocking keys, and strings within two edits share at least one. The number of keys is independent of string
length, and strings that share a key match in five sixths of their characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import levenshtein, xxhash64

from tradeloom.operators.joins import join_salted
from tradeloom.session import materialize

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = 12


def generate_blocking_keys(df: DataFrame, column: str, edited: bool) -> DataFrame:
    """Return one row per string and distinct blocking ``key``, with the string's hash as ``<column>_id``.

    With ``edited``, generate the keys of every string the value could have been edited from: their ``size`` differs by
    up to two, and the substring between the edits is shifted by up to one position.
    """
    max_length_diff, max_shift = (MAX_EDIT_DISTANCE, 1) if edited else (0, 0)

    def offset_sql(segment: str) -> str:
        return f"int(({segment}) * size DIV {_NUM_SEGMENTS})"

    prefix = f"left({column}, {offset_sql('first')})"
    middle = f"substr({column}, 1 + {offset_sql('first + 1')} + shift, {offset_sql('second')} - {offset_sql('first + 1')})"
    suffix = f"right({column}, size - {offset_sql('second + 1')})"
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, column)
        .selectExpr(
            column,
            f"xxhash64({column}) AS {column}_id",
            f"length({column}) AS own_size",
        )
        .selectExpr(
            "*",
            f"explode(sequence(greatest(own_size - {max_length_diff}, 0), own_size + {max_length_diff})) AS size",
        )
        .selectExpr("*", f"explode(sequence(1, {_NUM_SEGMENTS - 1})) AS second")
        .selectExpr("*", "explode(sequence(0, second - 1)) AS first")
        .selectExpr("*", f"explode(sequence(-{max_shift}, {max_shift})) AS shift")
        .selectExpr(
            f"{column}_id",
            f"xxhash64(size, first, second, {prefix}, {middle}, {suffix}) AS key",
        )
        .distinct()
    )


def find_fuzzy_matches(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return all pairs of ``wanted`` and ``known`` strings within two edits, with their ``distance`` in code points.

    Each input has one string column: ``wanted`` in ``query_df`` and ``known`` in ``reference_df``. The salted join on
    blocking keys uses only hashes. Strings are joined back only for candidate pairs, so a hash collision costs an extra
    comparison but never produces a false match. Both sides' keys are materialized first: otherwise the planner would
    estimate their size from the input strings and broadcast them.
    """
    query_df = query_df.distinct()
    reference_df = reference_df.distinct()
    query_keys = materialize(generate_blocking_keys(query_df, "wanted", edited=True))
    reference_keys = materialize(
        generate_blocking_keys(reference_df, "known", edited=False)
    )
    candidates = join_salted(reference_keys, query_keys, ["key"]).drop("key").distinct()
    return (
        candidates.join(
            query_df.withColumn("wanted_id", xxhash64("wanted")), "wanted_id"
        )
        .join(reference_df.withColumn("known_id", xxhash64("known")), "known_id")
        .select("wanted", "known", levenshtein("wanted", "known").alias("distance"))
        .filter(f"distance <= {MAX_EDIT_DISTANCE}")
    )
