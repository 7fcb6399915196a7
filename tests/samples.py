"""Small synthetic source files and tables for the tests."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

from pyspark.sql import DataFrame, SparkSession

from tests.support import day, parse_utc_timestamp
from tradeloom import schemas
from tradeloom.session import create_local_dataframe

Sheet = Sequence[Sequence[str | None] | None]

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def line(
    label: str | None, exports: object = None, imports: object = None
) -> list[str | None]:
    """Build one row of a trade report."""
    return [
        None if cell is None else str(cell)
        for cell in (label, exports, None, None, imports, None, 1)
    ]


JANUARY_SHEET = [
    line("Title"),
    line(" ВСЬОГО:", 100, 80),
    line("ALPHA", 60, 50),
    line("01 коні", 10, 5),
    line(None),
    line("10 зерно", 50),
    line("27 газ", "-", 40),
    line("Різне", 0, 5),
    line("BETA", 40, 30),
    line("10 зерно", 40, 30),
]
FEBRUARY_SHEET = [
    line(" ВСЬОГО:", 150, 120),
    line("ALPHA", 115, 70),
    line("01  Коні", 25, 8),
    line("10 зерно", 90, 12),
    line("BETA", 35, 50),
    line("10 зерно", 35, 50),
]
TWO_REPORTS = [
    ("trade_01_2025.xlsx", JANUARY_SHEET),
    ("trade_02_25.xlsx", FEBRUARY_SHEET),
]


def make_sheet_rows(
    spark: SparkSession, files: Sequence[tuple[str, Sheet | None]]
) -> DataFrame:
    """Build a DataFrame of sheet rows, indexing the files in order. A None sheet marks an unreadable file."""
    rows = []
    for file_idx, (name, sheet) in enumerate(files):
        if sheet is None:
            rows.append((name, file_idx, 0, None, "unreadable"))
        rows += [
            (name, file_idx, row_idx, cells, None)
            for row_idx, cells in enumerate(sheet or [])
        ]
    return create_local_dataframe(spark, reversed(rows), schemas.SHEET_ROWS)


def make_trade_raw(spark: SparkSession, records: Sequence[tuple]) -> DataFrame:
    """Build a raw trade DataFrame from ``(period, country, product or None, exports, imports)`` tuples."""
    rows = [
        (
            product or country,
            *(
                Decimal(exports),
                None,
                None,
                None if imports is None else Decimal(imports),
                None,
                None,
            ),
            *(f"trade_{period}.xlsx", period, int(period[:4]), day(f"{period}-01")),
            *((country, product) if product else (None, None)),
        )
        for period, country, product, exports, imports in records
    ]
    return create_local_dataframe(spark, rows, schemas.TRADE_RAW)


def quotes(**rates: float | None) -> str:
    """Build the JSON response body of an exchange rate feed."""
    return json.dumps(
        [
            {"cc": code, "txt": code.lower(), "rate": rate}
            for code, rate in rates.items()
        ]
    )


def make_html_table(*rows: Sequence[str]) -> str:
    rendered_rows = ("".join(f"<td>{cell}</td>" for cell in row) for row in rows)
    return f"<table>{''.join(f'<tr>{row}</tr>' for row in rendered_rows)}</table>"


def make_page_fetches(
    spark: SparkSession,
    kind: str,
    *html_bodies: str | None,
    url: str = "https://site.example/a/b.htm",
) -> DataFrame:
    """Build a DataFrame of successive fetches of one page, given from oldest to latest."""
    rows = [
        (index, url, kind, "national", parse_utc_timestamp("2026-01-01"), html)
        for index, html in enumerate(html_bodies)
    ]
    return create_local_dataframe(spark, rows, schemas.SOURCE_PAGES)


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    entries = (
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{kind}" Target="{target}"/>'
        for index, (kind, target) in enumerate(relationships)
    )
    return f"<Relationships>{''.join(entries)}</Relationships>"


def workbook_from_xml(rows_xml: str, shared_strings: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is stored as sheet2.xml, after a dummy sheet1.xml."""
    members = {
        "_rels/.rels": _build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets><sheet r:id="r1"/><sheet r:id="r0"/>'
        "</sheets></workbook>",
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData><row><c><v>9</v></c></row></sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook(sheet: Sheet) -> bytes:
    """Build an XLSX workbook that stores ``sheet`` as inline strings."""

    def render_cell(value: str | None) -> str:
        return (
            "<c/>"
            if value is None
            else f'<c t="inlineStr"><is><t>{escape(value, {chr(13): "&#13;"})}</t></is></c>'
        )

    return workbook_from_xml(
        "".join(f"<row>{''.join(map(render_cell, row or []))}</row>" for row in sheet)
    )


_DICTIONARY_SHEET = [
    ["Товар"],
    ["I. Тварини"],
    ["01 коні", *"123456", "horses"],
    ["10 зерно", *"123456", "grain"],
]
_COUNTRIES_CSV = "country_id;alpha2;alpha3;name_short;name_official;name_en;name_for_stg\r\n8;NA;ALP;;;Alphaland;ALPHA\r\n"

LANDED_FILES = {
    **{f"workbooks/{name}": workbook(sheet) for name, sheet in TWO_REPORTS},
    "dict_workbooks/list.xlsx": workbook(_DICTIONARY_SHEET),
    "rate_payloads/bank/2025-01-09/rates.json": quotes(USD=40.0).encode(),
    "rate_payloads/bank/2025-02-09/rates.json": quotes(USD=42.0).encode(),
    "country/list.csv": _COUNTRIES_CSV.encode("utf-8-sig"),
    "country_alias/list.csv": "id_cnt;country_id;name_for_stg;name_en\r\n1;8;ALPHA;\r\n".encode(
        "utf-8-sig"
    ),
}


def write_landing_files(
    landing_dir: Path, files: Mapping[str, bytes] = LANDED_FILES
) -> None:
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(content)
