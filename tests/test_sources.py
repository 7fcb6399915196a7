"""Test the source readers. The corrupt files and connection settings used here are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import isnull

from tests import samples
from tests.brute_force import parse_workbook_cells
from tests.support import (
    assert_rows,
    day,
    parse_utc_timestamp,
    run_sql,
    settings,
    collect_tuples,
)
from tradeloom import schemas
from tradeloom.session import create_local_dataframe
from tradeloom.sources import queries
from tradeloom.sources.database import EMBEDDED_DATABASE, Database
from tradeloom.sources.landing import LandingZone
from tradeloom.sources.lists import read_csv
from tradeloom.sources.sheets import (
    explode_sheet_cells,
    extract_sheet_rows,
    union_by_header,
)


def test_workbook_cells_match_reference_parser(spark, data_dir):
    expected = []
    for file_idx, name, content in collect_tuples(run_sql(data_dir, "FROM workbooks")):
        cells = parse_workbook_cells(content)
        cell_rows = (
            [(-1, -1, None, False)]
            if cells is None
            else [(*cell, True) for cell in cells]
        )
        expected += [(file_idx, name, *cell) for cell in cell_rows]
    assert_rows(queries.scan_workbook_cells(spark, data_dir), expected)


def test_parses_all_cell_types_and_flags_corrupt_workbooks(spark):
    valid_workbook = samples.workbook_from_xml(
        """<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c r="D2" s="1"/>
           <c r="AA2"><f>1+1</f><v>2.50</v></c></row>
           <row><c t="inlineStr"><is><r><t>in</t></r><r><t>line </t></r></is></c><c t="b"><v>1</v></c></row>
           <row><c r="A9" t="str"><v>far</v></c></row>""",
        "<si><r><t> a &amp;</t></r><r><t>&#32;b</t></r><rPh><t>hint</t></rPh></si><si><t/></si>",
    )
    corrupt_workbooks = [
        b"",
        valid_workbook[:-30],
        b"\xd0\xcf\x11\xe0 legacy",
        samples.workbook_from_xml(
            '<row><c t="s"><v>-1</v></c></row>', "<si><t>x</t></si>"
        ),
        samples.workbook_from_xml('<row><c r="ZZZZZZ1"><v>1</v></c></row>'),
        samples.workbook_from_xml("<row><c><v>1</v></c></row><row>"),
    ]
    files = [
        (index, "f.xlsx", content)
        for index, content in enumerate(
            [valid_workbook, samples.workbook([]), *corrupt_workbooks]
        )
    ]
    cells_df = explode_sheet_cells(
        extract_sheet_rows(create_local_dataframe(spark, files, schemas.WORKBOOKS))
    ).drop("source_file")
    expected_cells = [
        (1, 1, " a & b"),
        (1, 26, "2.50"),
        (2, 0, "inline "),
        (2, 1, "1"),
        (8, 0, "far"),
    ]
    assert_rows(
        cells_df,
        [(0, *cell, True) for cell in expected_cells]
        + [(2 + n, -1, -1, None, False) for n in range(len(corrupt_workbooks))],
    )


def test_unions_sheets_by_exact_header_match(spark):
    files = [
        ("moved", [["B", "B", "A", "A"], ["x", "1", "2", "3"], ["short"]]),
        ("other", [["label", "a", "A "], ["y", "4", "5"]]),
        ("headless", [None, ["z", "6"]]),
        ("broken", None),
    ]
    unioned_df = union_by_header(
        samples.make_sheet_rows(spark, files), "label", {"a": "A", "b": "B"}
    ).select("label", "a", "b")
    assert_rows(
        unioned_df,
        [("x", "2", "1"), ("short", None, None), ("y", None, None), ("z", None, None)],
    )


def test_landing_zone_reads_directories_of_raw_files(spark, tmp_path):
    files = {
        "workbooks/b/звіт 1+1%_01_2025.xlsx": samples.workbook([["x"]]),
        "workbooks/a/empty.xlsx": b"",
        "dict_workbooks/list.xlsx": samples.workbook([["y"]]),
        "rate_payloads/bank/2026-01-05/answer.json": '[\n"я"]'.encode(),
        "run_results/2026-01-06/report.json": b"{}",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content)
    landing = LandingZone(spark, str(tmp_path))
    assert_rows(
        landing.trade_sheets().select(
            "file_idx", "source_file", "cells", isnull("error")
        ),
        [(1, "empty.xlsx", None, False), (2, "звіт 1+1%_01_2025.xlsx", ["x"], True)],
    )
    assert_rows(
        landing.dictionary_sheets(2026).select("cells", "year"), [(["y"], 2026)]
    )
    assert_rows(
        landing.rate_payloads().drop("landed_at"),
        [(1, "bank", day("2026-01-05"), '[\n"я"]')],
    )
    assert_rows(landing.run_results().drop("landed_at"), [(1, day("2026-01-06"), "{}")])


def _read_list_from_text(spark, tmp_path, text: str):
    (tmp_path / "list.csv").write_bytes(text.encode("utf-8-sig"))
    return read_csv(spark, str(tmp_path), "id bigint, code string, name string")


def test_read_csv_preserves_values(spark, tmp_path):
    text = 'id;code;name\r\n1;NA;" a;""b"", c "\r\n2;-; x\\ \r\n3;;"one\r\ntwo\nthree"\r\n4;"";#\r\n'
    expected = [
        (1, "NA", ' a;"b", c '),
        (2, "-", " x\\ "),
        (3, None, "one\r\ntwo\nthree"),
        (4, None, "#"),
    ]
    assert_rows(_read_list_from_text(spark, tmp_path, text), expected)


def test_read_csv_accepts_lf_line_endings(spark, tmp_path):
    text = 'id;code;name\n1;a;"x\r\ny"\n2;b;\n'
    assert_rows(
        _read_list_from_text(spark, tmp_path, text),
        [(1, "a", "x\r\ny"), (2, "b", None)],
    )


@pytest.mark.parametrize(
    "text",
    [
        "id;name;code\r\n1;a;b\r\n",
        "id;code;name\r\n1;a\r\n",
        "id;code;name\r\n1;a;b;c\r\n",
        "id;code;name\r\none;a;b\r\n",
        'id;code;name\r\n1;"a"b";c\r\n',
    ],
)
def test_read_csv_raises_on_wrong_header_or_malformed_row(spark, tmp_path, text):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        _read_list_from_text(spark, tmp_path, text).collect()


def test_database_writes_preserve_values_without_duplicates_on_task_retry(
    spark, monkeypatch
):
    database = EMBEDDED_DATABASE
    original_send = Database._send
    attempt_counts = iter([2, 1, 2, 2, 2])
    entry = (
        day("2025-10-26"),
        "s",
        None,
        "error",
        "я" * 50_000,
        0.1,
        parse_utc_timestamp("2025-10-26T00:30:00.000001"),
    )
    rows = [
        entry,
        entry,
        (
            day("2025-03-30"),
            "s",
            1,
            "ok",
            "",
            None,
            parse_utc_timestamp("2025-03-30T03:30"),
        ),
    ]
    log_df = create_local_dataframe(spark, rows, schemas.ETL_LOG)
    with settings(spark, {"spark.sql.session.timeZone": "Europe/Kyiv"}):
        database.replace(log_df, "entries", schemas.ETL_LOG)
        database.replace(log_df.limit(0), "entries", schemas.ETL_LOG)
        assert database.read(spark, "entries", schemas.ETL_LOG, "etl_date").isEmpty()
        monkeypatch.setattr(
            Database,
            "_send",
            lambda *args: [original_send(*args) for _ in range(next(attempt_counts))][
                0
            ],
        )
        assert database.append(log_df, "entries", schemas.ETL_LOG) == 3
        with pytest.raises(OSError, match="unchanged"):
            database.replace(log_df.limit(1), "entries", schemas.ETL_LOG)
        assert_rows(database.read(spark, "entries", schemas.ETL_LOG, "etl_date"), rows)
    assert spark.read.jdbc(database.url, "entries").columns == log_df.columns
    assert (
        spark.read.jdbc(database.url, "sys.systables")
        .filter("TABLENAME RLIKE 'ENTRIES_'")
        .isEmpty()
    )


def test_database_loads_from_settings_and_hides_password_in_repr(spark):
    assert Database.from_settings(spark) is None
    # The JDBC URL and password are dummy values.
    with settings(
        spark,
        {
            "spark.tradeloom.jdbc.url": "jdbc:made:up",
            "spark.tradeloom.jdbc.password": "made-up",
        },
    ):
        database = Database.from_settings(spark)
    assert database == Database("jdbc:made:up", {"password": "made-up"})
    assert "made" not in repr(database)
