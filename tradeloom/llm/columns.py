"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    transform,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace. Null text yields an empty array."""
    # Java splits on a single character several times faster than on a regex.
    return array_remove(
        split(regexp_replace(null_to_empty(text), r"[\t-\r]", " "), " "), ""
    )


def word_count(text: Column | str) -> Column:
    """Count the :func:`words` in the text."""
    return size(words(text)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Catalyst re-evaluates an expression at every reference, which inside a lambda means once per element.
    Referencing a lambda variable is only a lookup.
    """
    return transform(array(value), lambda x: body(x))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*(expr.alias(name) for name, expr in fields.items()))


def wrap_rows(rows: DataFrame, /, **temp_columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct, so ``temp_columns`` can be added without colliding with its column names."""
    return rows.select(
        struct("*").alias("row"),
        *(expr.alias(name) for name, expr in temp_columns.items()),
    )


def unwrap_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Restore the columns nested by :func:`wrap_rows` and append ``extra_columns``, replacing any of the same name."""
    original_columns = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in original_columns), *extra_columns
    )
