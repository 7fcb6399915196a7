"""Unit tests for the column expressions. The mistyped labels and malformed documents are synthetic."""

from __future__ import annotations

import html.entities
import json
import random
from decimal import Decimal
from urllib.parse import urljoin

import pytest
from pyspark.sql.functions import col, lit

from tests.support import assert_rows, day, collect_tuples
from tradeloom.functions import dates, numbers, text, urls
from tradeloom.session import create_local_dataframe


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict):
        input_df = create_local_dataframe(
            spark, [(value,) for value in cases], "value string"
        ).repartition(1)
        assert (
            dict(
                collect_tuples(
                    input_df.select("value", column_fn(col("value")).alias("result"))
                )
            )
            == cases
        )

    return assert_cases


def test_normalize_label(check):
    cases = {
        "  02\tМ’ЯСO ": "02 м'ясо",
        '«a» "e"\r\n`i´': "'а' 'е' 'і'",
        "\xa0x": "\xa0x",
        " ": "",
        None: None,
    }
    check(text.normalize_label, cases)
    check(
        text.normalize_label, {normalized: normalized for normalized in cases.values()}
    )


def test_product_code_is_extracted_from_untrimmed_label(check):
    check(
        text.product_code,
        {
            "1 x": "01",
            "27 x": "27",
            " 27 x": "02",
            "2701 x": "27",
            "": "00",
            "\xa01": "\xa01",
        },
    )


def test_trimming_handles_unicode_whitespace(check):
    non_whitespace = "\N{ZERO WIDTH SPACE}x"
    check(
        text.trim_space,
        {
            "\xa0\t a b\N{EM SPACE}\n": "a b",
            non_whitespace: non_whitespace,
            "\x85\N{IDEOGRAPHIC SPACE}": "",
        },
    )
    check(text.trim_space, {None: None})
    check(text.is_blank, {"\xa0 ": True, "": True, None: True, "-": False})


def test_classifies_labels_as_headers_or_products(check):
    check(
        text.section_header,
        {" ALPHA\xa0": "ALPHA", "\xa012 x": None, "  ": None, "٣ x": "٣ x", None: None},
    )
    check(
        text.starts_with_digit, {"\xa012 x": True, "27": True, "x\n1": False, "": False}
    )


def test_is_not_in_trims_labels_and_excludes_nulls(check):
    check(
        lambda label: text.is_not_in(label, ["A"]),
        {" A\xa0": False, "a": True, None: False},
    )
    check(lambda label: text.is_not_in(label, []), {"A": True, None: False})


def test_last_segment(check):
    check(
        lambda name: text.last_segment(name, "none"),
        {"a.b.c": "c", "c": "c", "a.": "", "": "none", None: "none"},
    )


def test_money_is_parsed_strictly_and_rounded_half_up(check):
    valid_cases = {
        " 1.5 ": "1.5",
        "+2": "2",
        ".5": "0.5",
        "5.": "5",
        "1.2E+3": "1200",
        "-0.0000005": "-0.000001",
    }
    near_zero_cases = {"1e-999999999": "0", "0e99": "0", "5e-7": "0.000001"}
    check(
        numbers.parse_money,
        {
            raw: Decimal(expected)
            for raw, expected in (valid_cases | near_zero_cases).items()
        },
    )
    invalid_inputs = [
        "NaN",
        "1,5",
        "1d",
        "-",
        "",
        "1 0",
        "1\n",
        "1e18",
        "1e999",
        "9" * 19,
        None,
    ]
    check(numbers.parse_money, dict.fromkeys(invalid_inputs))


def test_number_parsers_return_null_for_malformed_or_non_finite_input(check):
    check(
        numbers.parse_number,
        {"1e2": 100.0, "1e999": None, "Infinity": None, "0x10": None, "1f": None},
    )
    check(
        numbers.parse_comma_number,
        {"101,2": 101.2, "1 015,50": 1015.5, "-0,25": -0.25, "1,2,3": None, "": None},
    )


def test_period_from_file_name(check):
    check(
        dates.period_from_file_name,
        {
            "a_03_2025.xlsx": "2025-03",
            "a_03_25.xlsx": "2025-03",
            "01_24_then_02_2025": "2025-02",
            "a_13_2025": "2025-13",
            "2025_03": "2003-25",
            "a.xlsx": "unknown",
        },
    )
    check(
        dates.period_start,
        {
            "2025-03": day("2025-03-01"),
            "2025-13": None,
            "0000-01": None,
            "unknown": None,
        },
    )


def test_first_date_in_text(check):
    cases = {
        "з 06.01.2025 по 09.01.2025": day("2025-01-06"),
        "31.02.2025 по 01.03.2025": None,
        "6.1.2025": None,
    }
    check(dates.first_date_in_text, cases)


def test_month_from_name(check):
    check(
        dates.month_from_name,
        {"січень": 1, "грудень": 12, "Січень": None, "За рік": None, None: None},
    )


@pytest.mark.parametrize(
    "base", ["http://a/b/c/d;p?q", "https://a", "https://a/b/?x=/y/z#top"]
)
def test_resolve_url_matches_urljoin(check, base):
    links = "g:h g ./g g/ /g //g ?y g?y g#s . ./ .. ../ ../g ../.. ../../../../g"
    links += " /./g /../g g. ..g ./../g g/./h g/../h g?y/../x"
    check(
        lambda href: urls.resolve_url(lit(base), href),
        {link: urljoin(base, link) for link in links.split()},
    )


def test_resolve_url_removes_dot_segments_from_absolute_urls_and_keeps_empty_segments(
    check,
):
    cases = {
        "https://x/a/../b.xls": "https://x/b.xls",
        "//x/./b.xls": "http://x/b.xls",
        "c//я d.xls": "http://a/c//я d.xls",
    }
    check(lambda href: urls.resolve_url(lit("http://a/b"), href), cases)


def _is_json(text: str) -> bool | None:
    try:
        json.loads(text)
    except ValueError:
        return None
    return True


def test_correlation_is_null_when_series_is_constant_over_non_null_pairs(spark):
    rows = [
        ("rises", 1.0, 2.0),
        ("rises", 2.0, 4.0),
        ("flat", 0.1, 1.0),
        ("flat", 0.1, 2.0),
        ("flat", 9.0, None),
    ]
    pairs_df = create_local_dataframe(spark, rows, "series string, a double, b double")
    assert_rows(
        pairs_df.groupBy("series").agg(numbers.correlation(pairs_df.a, pairs_df.b)),
        [("rises", 1.0), ("flat", None)],
    )
