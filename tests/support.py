"""Shared test helpers: DuckDB views, row assertions and temporary Spark config overrides."""

from __future__ import annotations

import contextlib
import datetime as dt
import math
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tradeloom.operators.skew import SLICE_ROWS_SETTING

RUN_DATE = dt.date(2026, 2, 28)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def _to_arrow(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in _to_arrow(table).columns)))


def _sort_key(row: Sequence) -> tuple:
    non_float_values = [
        str(value)
        for value in row
        if not isinstance(value, float) and value is not None
    ]
    return (
        non_float_values,
        [value is None for value in row],
        [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
    )


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, counting duplicates. Doubles are compared within ``tolerance``."""
    actual_table = _to_arrow(actual)
    expected_array = pa.array(
        list(expected),
        pa.struct([field.with_nullable(True) for field in actual_table.schema]),
    )
    actual_rows = sorted(collect_tuples(actual_table), key=_sort_key)
    expected_rows = sorted(
        collect_tuples(pa.Table.from_struct_array(expected_array)), key=_sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the result of ``sql``."""
    actual_table = _to_arrow(actual)
    expected_table = run_sql(data_dir, sql)
    assert [(field.name, field.type) for field in actual_table.schema] == [
        (field.name, field.type) for field in expected_table.schema
    ]
    assert_rows(actual_table, collect_tuples(expected_table))


@contextlib.contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_hot_key_threshold(
    spark: SparkSession, max_rows: int
) -> contextlib.AbstractContextManager[None]:
    """Temporarily treat any key with more than ``max_rows`` rows as a hot key."""
    return settings(spark, {SLICE_ROWS_SETTING: max_rows})


def list_parquet_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))
