"""Column expressions for parsing periods and dates from file names, headers and free text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    lit,
    month,
    nullif,
    regexp_replace,
    regexp_substr,
    unix_micros,
    when,
    year,
)

from tradeloom.vocabulary import MONTH_NAMES

UNKNOWN_PERIOD = "unknown"

# Period formats in file names: MM_YYYY, with MM_YY as a fallback.
_LONG_PERIOD_PATTERN = r"([0-9]{2})_([0-9]{4})"
_SHORT_PERIOD_PATTERN = r"([0-9]{2})_([0-9]{2})"

_DOTTED_DATE_PATTERN = r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})"


def period_from_file_name(name: Column) -> Column:
    """Extract a file name's period as ``YYYY-MM``, or ``unknown`` if it has none. The month is not validated."""

    def extract_period(pattern: str, replacement: str) -> Column:
        match = regexp_substr(name, lit(pattern))
        return regexp_replace(match, pattern, replacement)

    return coalesce(
        extract_period(_LONG_PERIOD_PATTERN, "$2-$1"),
        extract_period(_SHORT_PERIOD_PATTERN, "20$2-$1"),
        lit(UNKNOWN_PERIOD),
    )


def parse_iso_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` as a date, returning null for other formats and invalid dates."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def period_start(period: Column | str) -> Column:
    """Return the first day of a ``YYYY-MM`` period, or null if the period is invalid."""
    return parse_iso_date(concat(period, lit("-01")))


def first_date_in_text(text: Column) -> Column:
    """Parse the first ``dd.mm.yyyy`` date in free text, returning null if it is missing or invalid."""
    return parse_iso_date(
        regexp_replace(
            regexp_substr(text, lit(_DOTTED_DATE_PATTERN)),
            _DOTTED_DATE_PATTERN,
            "$3-$2-$1",
        )
    )


def month_from_name(name: Column, names: Sequence[str] = MONTH_NAMES) -> Column:
    """Map a month name to its number (1-12), or null if there is no exact match."""
    return nullif(array_position(lit(list(names)), name), lit(0)).cast("int")


def month_number(date: Column | str) -> Column:
    """Return a sequential month index, so that window frames and lags can count in calendar months."""
    return year(date) * 12 + month(date)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds, independent of the session time zone."""
    return (unix_micros(end) - unix_micros(start)) / 1e6
