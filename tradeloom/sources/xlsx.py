"""Parse cell values from .xlsx files. This module runs on the executors and imports nothing else from the package."""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

import pyarrow as pa

# Sheet size limits of the .xlsx format.
MAX_ROWS = 1_048_576
MAX_COLUMNS = 16_384

_ROWS_PER_BATCH = 10_000
_SHEET_ROW = pa.struct(
    [
        ("source_file", pa.string()),
        ("file_idx", pa.int64()),
        ("row_idx", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("error", pa.string()),
    ]
)


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the archive members that ``part`` references, keyed by relationship ID and by its type's last segment."""
    folder, name = posixpath.split(part)
    members = {}
    for relationship in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        member = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        members[relationship.attrib["Id"]] = members[
            posixpath.basename(relationship.attrib["Type"])
        ] = member
    return members


def _iter_elements(
    archive: zipfile.ZipFile, member: str, tag: str
) -> Iterator[Element]:
    with archive.open(member) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _join_text_runs(text: Element, namespace: str) -> str:
    """Concatenate the rich text runs of a string. Phonetic hints also contain text but are excluded."""
    return "".join(
        run.findtext(f"{namespace}t", "")
        for run in (text, *text.findall(f"{namespace}r"))
    )


def _parse_cell_address(address: str) -> tuple[int, int]:
    """Convert a cell address such as ``B7`` to zero-based row and column indexes."""
    letters = address.rstrip("0123456789")
    col_number = 0
    for letter in letters.upper():
        col_number = col_number * 26 + ord(letter) - ord("A") + 1
    return int(address[len(letters) :]) - 1, col_number - 1


def _iter_cell_values(
    rows: Iterator[Element], namespace: str, shared_strings: dict[int, str]
) -> Iterator[tuple[int, int, str]]:
    """Yield (row, column, text) for each non-empty cell. A row or cell without an address follows the previous one."""
    row_idx = -1
    for row in rows:
        row_idx = int(row.attrib["r"]) - 1 if "r" in row.attrib else row_idx + 1
        col_idx = -1
        for cell in row.findall(f"{namespace}c"):
            row_idx, col_idx = (
                _parse_cell_address(cell.attrib["r"])
                if "r" in cell.attrib
                else (row_idx, col_idx + 1)
            )
            if not (0 <= row_idx < MAX_ROWS and 0 <= col_idx < MAX_COLUMNS):
                raise ValueError(
                    f"row {row_idx + 1}, column {col_idx + 1} lies outside the sheet"
                )
            inline_string = cell.find(f"{namespace}is")
            value = (
                cell.findtext(f"{namespace}v")
                if inline_string is None
                else _join_text_runs(inline_string, namespace)
            )
            if value and cell.get("t") == "s":
                value = shared_strings[int(value)]
            if value:
                yield row_idx, col_idx, value


def read_first_sheet(content: bytes) -> dict[int, list[str | None]]:
    """Return the first sheet's non-empty rows, keyed by zero-based row index. Raises if the file is corrupt."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        workbook_member = _read_relationships(archive, "")["officeDocument"]
        workbook = ElementTree.fromstring(archive.read(workbook_member))
        namespace = workbook.tag.removesuffix("workbook")
        parts = _read_relationships(archive, workbook_member)
        sheet = next(workbook.iter(f"{namespace}sheet"))
        sheet_member = next(
            parts[value] for name, value in sheet.items() if name.endswith("}id")
        )

        string_items = (
            _iter_elements(archive, parts["sharedStrings"], f"{namespace}si")
            if "sharedStrings" in parts
            else ()
        )
        shared_strings = {
            index: _join_text_runs(text, namespace)
            for index, text in enumerate(string_items)
        }

        cells_by_row: dict[int, list[str | None]] = {}
        rows = _iter_elements(archive, sheet_member, f"{namespace}row")
        for row_idx, col_idx, value in _iter_cell_values(
            rows, namespace, shared_strings
        ):
            cells = cells_by_row.setdefault(row_idx, [])
            cells.extend([None] * (col_idx + 1 - len(cells)))
            cells[col_idx] = value
        return cells_by_row


def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``source_file, file_idx, content`` into batches of sheet rows, at least one row per file."""
    buffered_rows: list[tuple] = []
    for batch in batches:
        for record in zip(*batch.columns):
            source_file, file_idx, content = (field.as_py() for field in record)
            try:
                rows = read_first_sheet(content) or {0: []}
            except MemoryError:
                raise
            except Exception as error:
                buffered_rows.append(
                    (source_file, file_idx, 0, None, f"{type(error).__name__}: {error}")
                )
            else:
                buffered_rows.extend(
                    (source_file, file_idx, row_idx, cells, None)
                    for row_idx, cells in rows.items()
                )
            if len(buffered_rows) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_struct_array(
                    pa.array(buffered_rows, _SHEET_ROW)
                )
                buffered_rows = []
    if buffered_rows:
        yield pa.RecordBatch.from_struct_array(pa.array(buffered_rows, _SHEET_ROW))
