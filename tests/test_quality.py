"""Test data quality checks and reference data maintenance using deliberately injected errors."""

from __future__ import annotations

import pytest

from tests import samples
from tests.brute_force import edit_distance
from tests.support import assert_rows, run_sql, collect_tuples
from tradeloom import schemas
from tradeloom.functions.expected_sql import normalize_label_sql
from tradeloom.ingest.expected_sql import TRADE_FILE_VERDICTS, VALID_PAYLOADS
from tradeloom.quality import checks, expected_sql, queries
from tradeloom.quality.countries import match_labels, suggest_countries
from tradeloom.quality.dictionary import find_yearly_changes
from tradeloom.quality.reconciliation import (
    compute_file_total_gaps,
    find_respelled_lines,
    find_series_anomalies,
)
from tradeloom.session import create_local_dataframe


def test_checks_count_nulls_duplicates_and_orphans(spark):
    df = create_local_dataframe(
        spark,
        [("a", 1), ("a", 1), ("a", 1), ("", 2), (None, 3), (None, 3)],
        "key string, id int",
    )
    parent_df = create_local_dataframe(spark, [("",), ("",), (None,)], "name string")
    assert_rows(
        checks.count_nulls(df, "t", ["key", "id"]),
        [("t", "key", "not_null", 2), ("t", "id", "not_null", 0)],
    )
    assert_rows(
        checks.count_duplicate_keys(df, "t", ["key", "id"]),
        [("t", "key,id", "unique", 1, 2)],
    )
    assert_rows(
        checks.count_orphans(df, "t", "key", parent_df, "name"),
        [("t", "key", "relationships", 3)],
    )


def test_reconciles_file_total_with_country_totals(spark):
    total_rows = [
        (" ВСЬОГО:", None, 100, 80),
        ("A", None, 60, None),
        ("A", None, 60, None),
        ("Різне", None, 30, 85),
    ]
    raw_df = samples.make_trade_raw(
        spark, [("2025-01", *row) for row in [*total_rows, ("A", "01 коні", 60, 1)]]
    )
    assert_rows(
        compute_file_total_gaps(raw_df),
        [("trade_2025-01.xlsx", 100, 90, 10, 80, 85, -5, 2)],
    )


def test_preflight_raises_on_empty_landing_zone(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        queries.landing_preflight(spark, str(tmp_path))


def test_alias_suggestions_match_brute_force(spark, any_dir):
    unmatched_sql = f"SELECT label, {normalize_label_sql('label')} FROM ({expected_sql.COUNTRY_MATCH_NORMALIZED}) WHERE candidates = 0"
    aliases_sql = f"SELECT country_id, {normalize_label_sql('name_for_stg')} FROM country_alias WHERE name_for_stg IS NOT NULL"
    aliases = collect_tuples(run_sql(any_dir, aliases_sql))
    expected = []
    for label, normalized_label in collect_tuples(run_sql(any_dir, unmatched_sql)):
        top_matches = {}
        for distance, country_id in sorted(
            (edit_distance(normalized_label, alias), country_id)
            for country_id, alias in aliases
        ):
            if distance <= 2 and len(top_matches) < 3:
                top_matches.setdefault(country_id, distance)
        expected += [
            (label, rank, *match)
            for rank, match in enumerate(top_matches.items(), start=1)
        ]
    assert expected
    assert_rows(queries.country_alias_suggestions(spark, any_dir), expected)


def test_ambiguous_alias_suggests_lowest_country_ids(spark):
    aliases = [
        (50, "АБВГ"),
        (50, "АБВДЖ"),
        *((country_id, "АБВДЖ") for country_id in range(10, 30)),
    ]
    aliases_df = create_local_dataframe(
        spark,
        [(n, *alias, None) for n, alias in enumerate(aliases)],
        schemas.COUNTRY_ALIAS,
    )
    raw_df = samples.make_trade_raw(
        spark, [("2025-01", label, None, 1, 1) for label in ("АБВ", "Aбвг", "АБВДЖ")]
    )
    matches_df = match_labels(raw_df, aliases_df)
    assert_rows(
        matches_df,
        [
            ("АБВ", 1, "none", 0, None),
            ("Aбвг", 1, "normalised", 1, 50),
            ("АБВДЖ", 1, "exact", 21, 10),
        ],
    )
    assert_rows(
        suggest_countries(matches_df, aliases_df),
        [("АБВ", 1, 50, 1), ("АБВ", 2, 10, 2), ("АБВ", 3, 11, 2)],
    )


def test_dictionary_changes_skip_missing_years(spark):
    groups = [("I", 2021, 1), ("I", 2024, 2), ("II", 2024, 3)]
    products = [("a", "01", 1), ("a", "01", 2), ("b", "02", 1), ("c", "03", 2)]
    products += [("d", "04", 1), ("d", "04", 2), ("e", "04", 3)]
    subgroups = [
        (name, "english", code, group_id, groups[group_id - 1][1])
        for name, code, group_id in products
    ]
    changes_df = find_yearly_changes(
        create_local_dataframe(spark, subgroups, schemas.PRODUCT_SUBGROUPS),
        create_local_dataframe(spark, groups, schemas.PRODUCT_GROUPS),
    )
    expected = [
        ("02", "removed"),
        ("03", "added"),
        ("04", "renamed"),
        ("04", "regrouped"),
    ]
    assert_rows(changes_df, [(code, 2024, change, 2021) for code, change in expected])


def test_detects_series_anomalies_and_spelling_variants(spark):
    series = [
        ("01", "27 газ", 5, 5),
        ("01", "27 газ", 5, 5),
        ("04", "27 газ", 4, None),
        ("05", "27 ГАЗ", 9, 9),
    ]
    raw_df = samples.make_trade_raw(
        spark, [(f"2025-{month}", "A", *rest) for month, *rest in series]
    )
    assert_rows(find_series_anomalies(raw_df), [("A", "27 газ", 2025, 1, 2, 1, 1)])
    assert_rows(find_respelled_lines(raw_df), [("A", "27 газ", 2025, 2, 9, 4)])


def test_preflight_counts_all_landed_inputs(spark, odd_dir):
    outcomes_df = spark.createDataFrame(
        queries.landing_preflight(spark, odd_dir).toArrow()
    )
    input_counts_sql = f"""
        SELECT 'rate_payload', count(*) FROM rate_payloads UNION ALL SELECT 'run_report', count(*) FROM run_results
        UNION ALL SELECT kind || '_page', count(*) FROM source_pages WHERE kind != 'index' GROUP BY kind
        UNION ALL SELECT 'trade_report', count(*) FROM ({TRADE_FILE_VERDICTS})
        UNION ALL SELECT 'trade_workbook', count(*) FROM workbooks
        UNION ALL SELECT 'dictionary_file', count(DISTINCT file_idx) FROM dict_sheet_rows
    """
    assert_rows(
        outcomes_df.groupBy("kind").sum("deliveries"),
        collect_tuples(run_sql(odd_dir, input_counts_sql)),
    )
    outcome_counts_sql = f"""
        SELECT 'trade_report', verdict, count(*) FROM ({TRADE_FILE_VERDICTS}) GROUP BY verdict
        UNION ALL SELECT 'rate_payload', 'ok', count(*) FROM ({VALID_PAYLOADS})
    """
    actual_df = outcomes_df.filter(
        "kind = 'trade_report' OR (kind = 'rate_payload' AND outcome = 'ok')"
    )
    assert_rows(actual_df, collect_tuples(run_sql(odd_dir, outcome_counts_sql)))
