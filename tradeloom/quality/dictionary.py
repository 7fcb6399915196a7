"""Year-over-year change detection for the product dictionary."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tradeloom.session import create_local_dataframe


def find_yearly_changes(subgroups: DataFrame, groups: DataFrame) -> DataFrame:
    """Find product codes ``added``, ``removed``, ``renamed`` or ``regrouped`` since the previous dictionary year.

    A code's sets of names differ if any name occurs in only one of the two years, so the sets are never collected.
    """
    names = (
        subgroups.filter("product_id IS NOT NULL")
        .join(groups, ["id_group", "year"])
        .unpivot(["product_id", "year"], ["subgroup", "group_name"], "kind", "name")
    )
    years = sorted(
        year
        for (year,) in subgroups.filter("product_id IS NOT NULL")
        .select("year")
        .distinct()
        .collect()
    )
    comparisons = [
        (source_year, year, previous_year, source_year == year)
        for previous_year, year in itertools.pairwise(years)
        for source_year in (previous_year, year)
    ]
    comparisons_df = create_local_dataframe(
        subgroups.sparkSession,
        comparisons,
        "source_year int, year int, previous_year int, is_new boolean",
    )
    comparison_keys = ["product_id", "year", "previous_year"]
    changes_sql = """array_compact(CASE
        WHEN NOT bool_or(in_old) THEN array('added')
        WHEN NOT bool_or(in_new) THEN array('removed')
        ELSE array(
            if(bool_or(kind = 'subgroup' AND in_old != in_new), 'renamed', NULL),
            if(bool_or(kind = 'group_name' AND in_old != in_new), 'regrouped', NULL))
        END) AS changes"""
    return (
        names.withColumnRenamed("year", "source_year")
        .join(broadcast(comparisons_df), "source_year")
        .groupBy(*comparison_keys, "kind", "name")
        .agg(expr("bool_or(is_new) AS in_new"), expr("bool_or(NOT is_new) AS in_old"))
        .groupBy(*comparison_keys)
        .agg(expr(changes_sql))
        .selectExpr("product_id", "year", "explode(changes) AS change", "previous_year")
    )
