"""Fragments for the DuckDB statements in the packages' ``expected_sql`` modules.

Those state in plain SQL what the queries return, without regard for scale. The tests compare the two.
"""

EXCLUDED_LABELS_SQL = "('ВСЬОГО:', 'ЕСВАТІНІ', 'НЕВИЗНАЧЕНІ КРАЇНИ')"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def trim_sql(text: str) -> str:
    """Without outer Unicode white space."""
    return f"regexp_replace({text}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def normalize_label_sql(label: str) -> str:
    """A label in its normal form."""
    lowered = rf"lower(trim(regexp_replace({label}, '[\t\r\n ]+', ' ', 'g'), ' '))"
    return f"""translate({lowered}, '’‘´`"«»ieoa', repeat('''', 7) || 'іеоа')"""


def product_code_sql(label: str) -> str:
    """A label's two-digit product code."""
    return rf"lpad(regexp_replace({label}[1:2], '[\t-\r ]', '', 'g'), 2, '0')"


def number(text: str) -> str:
    """A decimal numeral as a finite double, else null."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') AND isfinite({value}) THEN {value} END"


def parse_money_sql(text: str) -> str:
    """A decimal numeral as a trade value, else null."""
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') THEN try_cast({text} AS DECIMAL(24, 6)) END"


def parse_decimal_comma_sql(text: str) -> str:
    """A numeral with a decimal comma as a double, else null."""
    return number(f"replace(replace({text}, ' ', ''), ',', '.')")


def total(value: str) -> str:
    """The sum of trade values, 0 if there is none."""
    return f"coalesce(sum({value}), 0)::DECIMAL(38, 6)"


def pearson_sql(a: str, b: str, min_rows: int) -> str:
    """The correlation over the rows with both values; null for too few rows or a constant side."""
    both = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    return f"""CASE WHEN count(*) {both} >= {min_rows} AND count(DISTINCT {a}) {both} > 1
                     AND count(DISTINCT {b}) {both} > 1 THEN corr({a}, {b}) END"""
