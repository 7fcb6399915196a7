"""Export baskets: a vector of export shares by product code for each market."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr

from tradeloom.session import materialize_with_metrics


class Baskets(NamedTuple):
    """Export baskets. ``rows`` has one row per ``country``, with its ``products`` and their ``shares`` summing to 1.

    ``codes`` lists the distinct product codes. Codes have two characters, which bounds the list and basket sizes.
    """

    rows: DataFrame
    codes: list[str]
    countries: int


def build_export_baskets(yearly_flows_df: DataFrame) -> Baskets:
    """Build each country's basket from the products with positive total exports across all years."""
    baskets_df = (
        yearly_flows_df.groupBy("country", "product_id")
        .agg(F.sum("exports").alias("exports"))
        .filter("exports > 0")
        .groupBy("country")
        .agg(
            expr("sort_array(collect_list(struct(product_id, exports))) AS bought"),
            F.sum("exports").alias("total"),
        )
        .selectExpr(
            "country",
            "bought.product_id AS products",
            "transform(bought.exports, value -> double(value) / double(total)) AS shares",
        )
    )
    materialized_df, metrics = materialize_with_metrics(
        baskets_df, countries=count("*")
    )
    codes = sorted(
        code
        for (code,) in materialized_df.select(explode("products")).distinct().collect()
    )
    return Baskets(materialized_df, codes, metrics["countries"])
