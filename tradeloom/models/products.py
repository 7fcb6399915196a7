"""The yearly product hierarchy: numbered groups and their products, identified by two-digit codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from tradeloom.functions.text import normalize_label, product_code
from tradeloom.operators.ordered import with_row_numbers


def _filter_product_entries(dictionary: DataFrame) -> DataFrame:
    """Drop header rows (no group) and notes or blank rows (no English name)."""
    return dictionary.filter("group_name IS NOT NULL AND name_complex_eng IS NOT NULL")


def assign_group_ids(dictionary: DataFrame, id_offset: int = 0) -> DataFrame:
    """Assign each distinct group and year a sequential ``id_group`` after ``id_offset``, ordered by name and year."""
    groups = _filter_product_entries(dictionary).select("group_name", "year").distinct()
    return with_row_numbers(groups, ["group_name", "year"], "id_group", id_offset)


def build_subgroups(dictionary: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one row per distinct product in each group and year.

    Every file repeats the dictionary, so rows are deduplicated both before and after label normalization.
    """
    return (
        _filter_product_entries(dictionary)
        .select("group_name", "year", "name_complex", "name_complex_eng")
        .distinct()
        .join(groups, ["group_name", "year"])
        .select(
            normalize_label("name_complex").alias("subgroup"),
            trim("name_complex_eng").alias("subgroup_eng"),
            product_code("name_complex").alias("product_id"),
            "id_group",
            "year",
        )
        .distinct()
    )
