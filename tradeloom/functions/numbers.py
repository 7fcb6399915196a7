"""Strict number parsing, and arithmetic that returns null for undefined results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    translate,
    try_divide,
    when,
)

from tradeloom.schemas import MONEY, MONEY_SUM

# Spark's casts also accept 'NaN', 'Infinity' and '1d', which in a report are annotations rather than numbers.
_MANTISSA_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER_PATTERN = rf"\A *+{_MANTISSA_PATTERN} *+\z"
_NUMBER_PATTERN = rf"\A *+{_MANTISSA_PATTERN}(?:[eE][+-]?[0-9]++)? *+\z"


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite. Null input returns null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a numeric string as a double, returning null on invalid input or overflow."""
    return when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_money(text: Column) -> Column:
    """Parse a numeric string as a decimal rounded half up to six places; null on invalid input or overflow."""
    decimal_value = text.try_cast(MONEY)
    magnitude = F.abs(parse_number(text))
    # Rounding '1e-999999999' digit by digit would stall the task, so range-check scientific notation as a double first.
    return (
        when(text.rlike(_PLAIN_NUMBER_PATTERN), decimal_value)
        .when(magnitude < 1e-7, lit(0))
        .when(magnitude < 1e19, decimal_value)
    )


def parse_comma_number(text: Column) -> Column:
    """Parse a number with a decimal comma and spaces as thousands separators: ``1 015,5`` becomes 1015.5."""
    return parse_number(translate(text, ", ", "."))


def money_sum(value: Column | str) -> Column:
    """Aggregate: return the exact sum of the non-null values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0)).cast(MONEY_SUM)


def ratio(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null if the divisor is 0."""
    return try_divide(dividend.cast("double"), divisor.cast("double"))


def safe_divide(dividend: Column, divisor: Column) -> Column:
    """Divide as doubles, returning null unless the divisor is positive."""
    return when(divisor > 0, ratio(dividend, divisor))


def is_non_constant(value: Column | str) -> Column:
    """Aggregate: check whether the values differ. Unlike testing variance > 0, this is immune to rounding error."""
    return F.min(value) < F.max(value)


def correlation(a: Column, b: Column) -> Column:
    """Aggregate: return the Pearson correlation of non-null pairs, or null if either column is constant across them.

    Spark's ``corr`` raises on a constant series, which is common for policy rates.
    """
    both_non_constant = is_non_constant(when(b.isNotNull(), a)) & is_non_constant(
        when(a.isNotNull(), b)
    )
    return when(
        both_non_constant,
        try_divide(regr_sxy(a, b), sqrt(regr_sxx(a, b)) * sqrt(regr_syy(a, b))),
    )
