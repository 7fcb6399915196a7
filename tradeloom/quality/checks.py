"""Declarative data quality checks. Each returns one row with its ``failures`` count; failures do not stop the job."""

from __future__ import annotations

import functools
from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, struct

from tradeloom.models.lineup import MART_LOOKUPS, MODELS
from tradeloom.session import materialize, run_concurrently
from tradeloom.storage import warehouse as tables
from tradeloom.storage.table import TableSpec
from tradeloom.storage.warehouse import TableReader

# Columns that must not be null. For a mart's lookup columns, this checks that the reference tables cover the data.
NOT_NULL = {
    tables.COUNTRY: ("country_id", "alpha2", "alpha3"),
    tables.COUNTRY_ALIAS: ("id_cnt", "country_id"),
    tables.TRADE_COUNTRY_MONTHLY: ("country", "year", "period", "date"),
    tables.TRADE_PRODUCT_MONTHLY: (
        "group_label",
        "product_name",
        "product_id",
        "year",
        "period",
        "date",
    ),
    tables.FX_MONTHLY_MEDIAN: (
        "currency_code",
        "month_date",
        "period",
        "median_rate_to_uah",
    ),
    tables.PRODUCT_GROUPS: ("id_group", "group_name", "year"),
    tables.PRODUCT_SUBGROUPS: ("subgroup", "subgroup_eng", "product_id", "id_group"),
    tables.MART_PRODUCT_LOCATION: (
        "group_label",
        "product_name",
        "product_id",
        "group_name",
        "year",
        "period",
        "date",
        "name_en",
        "country_id",
    ),
    tables.MART_TRADE_SUMMARY: (
        "country",
        "year",
        "period",
        "date",
        "name_en",
        "country_id",
        "median_rate_to_uah",
    ),
}

# Ids, and the keys on which lookups and upserts rely.
UNIQUE = (
    (tables.COUNTRY, ("country_id",)),
    (tables.COUNTRY_ALIAS, ("id_cnt",)),
    (tables.COUNTRY_ALIAS, ("name_for_stg",)),
    (tables.PRODUCT_GROUPS, ("id_group",)),
    (tables.PRODUCT_SUBGROUPS, ("product_id", "year")),
    (tables.FX_MONTHLY_MEDIAN, ("currency_code", "month_date")),
    (tables.TRADE_COUNTRY_MONTHLY, ("country", "period")),
    (tables.MART_PRODUCT_LOCATION, ("product_id", "group_label", "year", "period")),
)

# Foreign keys as (child table, child column, parent table, parent column).
RELATIONSHIPS = (
    (tables.PRODUCT_SUBGROUPS, "id_group", tables.PRODUCT_GROUPS, "id_group"),
    (tables.COUNTRY_ALIAS, "country_id", tables.COUNTRY, "country_id"),
    (
        tables.TRADE_PRODUCT_MONTHLY,
        "product_id",
        tables.PRODUCT_SUBGROUPS,
        "product_id",
    ),
    (tables.TRADE_PRODUCT_MONTHLY, "group_label", tables.COUNTRY_ALIAS, "name_for_stg"),
)


def _check_label_columns(table: str, column: str, check: str) -> list[str]:
    return [
        f"'{table}' AS table_name",
        f"'{column}' AS column_name",
        f"'{check}' AS check_name",
    ]


def _union_results(results: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, results)


def count_nulls(
    df: DataFrame, table: str, columns: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Count the nulls in each of ``columns`` in a single pass. Each row counts ``weight`` times."""

    def build_result_sql(column: str) -> str:
        failures = f"coalesce(sum(if({column} IS NULL, {weight}, 0)), 0)"
        return f"struct({', '.join(_check_label_columns(table, column, 'not_null'))}, {failures} AS failures)"

    return df.selectExpr(f"inline(array({', '.join(map(build_result_sql, columns))}))")


def count_duplicate_keys(
    df: DataFrame, table: str, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Count the duplicated values of ``keys`` and their ``surplus_rows``. Keys containing a null are ignored."""
    # Grouping by the bare columns would reuse an upstream join's partitioning and disable its skew join optimization.
    key_counts = (
        df.dropna(subset=list(keys))
        .groupBy(struct(*keys))
        .agg(expr(f"sum({weight}) AS copies"))
    )
    return key_counts.filter("copies > 1").selectExpr(
        *_check_label_columns(table, ",".join(keys), "unique"),
        "count(*) AS failures",
        "coalesce(sum(copies - 1), 0) AS surplus_rows",
    )


def count_orphans(
    child_df: DataFrame,
    table: str,
    column: str,
    parent_df: DataFrame,
    parent_column: str,
) -> DataFrame:
    """Count the rows whose non-null ``column`` matches no parent. Rows are aggregated by value before the join."""
    value_counts = child_df.dropna(subset=[column]).groupBy(column).count()
    orphans = value_counts.join(
        parent_df.selectExpr(f"{parent_column} AS {column}").distinct(),
        column,
        "left_anti",
    )
    return orphans.selectExpr(
        *_check_label_columns(table, column, "relationships"),
        "coalesce(sum(count), 0) AS failures",
    )


def _build_weighted_reader(
    read: TableReader, get_check_exprs: Callable[[TableSpec], Mapping[str, str]]
) -> TableReader:
    """Build a reader that adds a ``weight`` column, for checking marts that are not stored.

    Each mart's staged trade flows are counted by their lookup keys and any checked columns they contain, which
    ``get_check_exprs`` returns as SQL expressions by column name. These counts replace the flows in the lookup joins,
    which avoids skew.
    """

    def build_weighted_tables(mart: TableSpec) -> dict[TableSpec, DataFrame]:
        staging_table, *lookup_tables = MODELS[mart].reads
        keys, join_lookups = MART_LOOKUPS[mart]
        flows = read(staging_table)
        exprs = {
            **get_check_exprs(staging_table),
            **get_check_exprs(mart),
            **{key: key for key in keys},
        }
        group_columns = (
            expr(sql).alias(name)
            for name, sql in exprs.items()
            if name in flows.columns
        )
        counts = materialize(
            flows.groupBy(*group_columns).agg(count("*").alias("weight"))
        )
        return {
            staging_table: counts,
            mart: join_lookups(counts, *map(read, lookup_tables)),
        }

    spark = read(tables.COUNTRY).sparkSession
    weighted = ChainMap(
        *run_concurrently(
            spark,
            [functools.partial(build_weighted_tables, mart) for mart in MART_LOOKUPS],
        )
    )
    return lambda spec: (
        weighted[spec] if spec in weighted else read(spec).withColumn("weight", lit(1))
    )


def run_not_null_checks(read: TableReader, derive_marts: bool = False) -> DataFrame:
    """Run all not-null checks. With ``derive_marts``, derive the marts from staged flows instead of reading them."""
    if derive_marts:
        read = _build_weighted_reader(
            read,
            lambda spec: {name: f"nvl2({name}, true, NULL)" for name in NOT_NULL[spec]},
        )
    weight = "weight" if derive_marts else "1"
    return _union_results(
        count_nulls(read(spec), spec.name, columns, weight)
        for spec, columns in NOT_NULL.items()
    )


def run_unique_checks(read: TableReader, derive_marts: bool = False) -> DataFrame:
    """Run all uniqueness checks. With ``derive_marts``, derive the marts from staged flows instead of reading them."""
    if derive_marts:
        read = _build_weighted_reader(
            read, lambda spec: {name: name for name in dict(UNIQUE).get(spec, ())}
        )
    weight = "weight" if derive_marts else "1"
    return _union_results(
        count_duplicate_keys(read(spec), spec.name, keys, weight)
        for spec, keys in UNIQUE
    )


def run_relationship_checks(read: TableReader) -> DataFrame:
    """Run all referential integrity checks."""
    return _union_results(
        count_orphans(read(child), child.name, column, read(parent), parent_column)
        for child, column, parent, parent_column in RELATIONSHIPS
    )


def run_all_checks(read: TableReader) -> DataFrame:
    """Run all declared checks."""
    return _union_results(
        [
            run_not_null_checks(read),
            run_unique_checks(read).drop("surplus_rows"),
            run_relationship_checks(read),
        ]
    )
