"""Generate test copies of the input tables with injected nulls, edge-case values, duplicates and a hot key."""

from __future__ import annotations

import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_DOUBLES = [None, float("nan"), float("inf"), float("-inf"), 0.0, -3.5]
_LABELS = [
    None,
    "",
    " ",
    "\xa0",
    "\xa0ВСЬОГО:\t",
    "Різне",
    " Різне",
    "ЕСВАТІНІ ",
    "7",
    " 27 ГАЗ",
    "27\t\nгaз",
    "😀 x",
]
_NAMES = [None, "", "NA", ' a;"b" ', "two\r\nlines", "two\nlines", "\\", "#", "\r", '"']
_JSON_BODIES = [
    None,
    "",
    " ",
    "null",
    "3",
    "[]",
    "{}",
    "[{}]",
    "[null]",
    '{"results": [null, {}]}',
    '{"results": []} x',
]
_CELLS = [
    None,
    [],
    [None],
    [" "],
    ["\xa0", "1"],
    ["\xa012 x", "1e2", "1e999", ".5", "-0.0000005", "5.", "Infinity"],
]

# Values that randomly replace the originals, by table and column.
_EDGE_CASE_VALUES = {
    "trade_raw": {
        "name_complex": _LABELS,
        "group_label": _LABELS,
        "product_name": _LABELS,
        "export_value_th_dol_usa": [Decimal(0), Decimal("-4.000001")],
        "import_value_th_dol_usa": [None, Decimal(0)],
        "export_percent_to_period_of_prev_year": _DOUBLES,
    },
    "fx_daily": {
        "currency_code": [None, "", "usd"],
        "currency_name": [None, "", "інша"],
        "rate": _DOUBLES,
    },
    "product_dict_raw": {
        "name_complex": _LABELS,
        "name_complex_eng": [None, " x "],
        "group_name": [None, "", "😀", "￮"],
    },
    "etl_log": {
        "records_loaded": [None, 0, -1],
        "runtime_seconds": _DOUBLES,
        "status": ["Error", " error", "Success"],
        "message": [None, ""],
    },
    "country": {
        "alpha2": _NAMES,
        "name_short": _NAMES,
        "name_official": _NAMES,
        "name_en": _NAMES,
    },
    "country_alias": {"name_for_stg": _LABELS, "name_en": _NAMES},
    "trade_sheet_rows": {"cells": _CELLS},
    "dict_sheet_rows": {"cells": _CELLS},
    "rate_payloads": {"body": _JSON_BODIES},
    "run_results": {"body": _JSON_BODIES},
    "source_pages": {"html": [None, "", "<table></table>"]},
    "workbooks": {"content": [b"", b"PK"]},
}

# For tables that allow duplicates: key values shared by a third of the rows. Null keys stay null.
_HOT_KEYS = {
    "trade_raw": {
        "name_complex": "ГАРЯЧА",
        "group_label": "ГАРЯЧА",
        "product_name": "27 газ",
    },
    "fx_daily": {"currency_code": "USD"},
    "product_dict_raw": {"group_name": "I. Гаряча"},
    "etl_log": {"source_name": "busy"},
}


def write_edge_case_tables(source_dir: Path, target_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for name, edge_case_values in _EDGE_CASE_VALUES.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name in _HOT_KEYS:
            for row in rng.sample(rows, len(rows) // 2):
                rows.append(
                    row
                    | {
                        key: value
                        for key, value in _HOT_KEYS[name].items()
                        if row[key] is not None
                    }
                )
        replacement_rate = 0.3 if name.startswith("country") else 0.04
        for row in rows:
            for column, values in edge_case_values.items():
                if rng.random() < replacement_rate:
                    row[column] = rng.choice(values)
        if name in _HOT_KEYS:
            rows += rng.sample(rows, len(rows) // 20) + [rows[-1]] * 100
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
