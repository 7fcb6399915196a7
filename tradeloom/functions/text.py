"""Column expressions for cleaning and classifying manually entered report labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    regexp_like,
    regexp_replace,
    substring,
    substring_index,
    translate,
    trim,
    when,
)

# All characters with the Unicode White_Space property. Excludes four separator controls that isspace() also accepts.
WHITE_SPACE = "".join(
    chr(code)
    for code in range(0x3001)
    if chr(code).isspace() and not 0x1C <= code <= 0x1F
)

# Apostrophe and quotation mark variants found in manually entered text.
QUOTE_MARKS = '’‘´`"«»'

# Latin homoglyphs typed in place of Cyrillic letters, and their Cyrillic equivalents.
LATIN_LOOKALIKES = "ieoa"
CYRILLIC_LETTERS = "іеоа"


def trim_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's ``trim`` misses tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return coalesce(trim_space(text), lit("")) == ""


def is_not_in(label: Column | str, excluded_labels: Sequence[str]) -> Column:
    """Check whether the trimmed label is non-null and not in ``excluded_labels``."""
    return isnotnull(label) & ~trim_space(label).isin(*excluded_labels)


def starts_with_digit(label: Column | str) -> Column:
    """Check whether the first non-whitespace character is 0-9, which marks a product line."""
    return regexp_like(label, lit(r"(?U)\A\s*+[0-9]"))


def section_header(label: Column | str) -> Column:
    """Return the trimmed label if it is a section header (neither blank nor a product line), otherwise null."""
    return when(regexp_like(label, lit(r"(?U)\A\s*+[^0-9]")), trim_space(label))


def normalize_label(label: Column | str) -> Column:
    """Normalize a label: collapse whitespace, lowercase, map quotes to apostrophes and Latin homoglyphs to Cyrillic."""
    single_spaced = trim(regexp_replace(label, r"[\t\r\n ]+", " "))
    return translate(
        lower(single_spaced),
        QUOTE_MARKS + LATIN_LOOKALIKES,
        "'" * len(QUOTE_MARKS) + CYRILLIC_LETTERS,
    )


def product_code(label: Column | str) -> Column:
    """Extract the two-digit code from a raw product label: ``1 x`` gives ``01`` and ``2701 x`` gives ``27``."""
    return lpad(regexp_replace(substring(label, 1, 2), r"\s", ""), 2, "0")


def last_segment(identifier: Column | str, default: str) -> Column:
    """Return the last segment of a dot-separated identifier, or ``default`` if the identifier is null or empty."""
    return when(length(identifier) > 0, substring_index(identifier, ".", -1)).otherwise(
        default
    )
