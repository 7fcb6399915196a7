"""Pre-load validation of landing zone deliveries."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, when

from tradeloom.ingest.indicators import check_inflation_pages, check_policy_pages
from tradeloom.ingest.rates import check_payloads
from tradeloom.ingest.run_reports import parse_run_reports
from tradeloom.ingest.trade_reports import file_verdicts, outline_reports
from tradeloom.sources.landing import LandingZone
from tradeloom.sources.sheets import FILE_KEY_COLUMNS


def _validate_reports(sheets: DataFrame) -> DataFrame:
    return file_verdicts(outline_reports(sheets)).withColumnRenamed("verdict", "reason")


def _validate_dictionaries(sheets: DataFrame) -> DataFrame:
    return sheets.groupBy(*FILE_KEY_COLUMNS).agg(
        when(count("error") > 0, "unreadable").alias("reason")
    )


def count_delivery_outcomes(landing: LandingZone) -> DataFrame:
    """Count ``deliveries`` by ``kind`` and ``outcome``, which is either ``ok`` or the loader's rejection reason.

    A spike in one reason is an early sign that a source has changed its format. Kinds with no deliveries are omitted.
    Raises ``FileNotFoundError`` if the landing zone has no deliveries at all.
    """
    validators = {
        "rate_payload": (
            ["rate_payloads"],
            lambda: check_payloads(landing.rate_payloads()),
        ),
        "inflation_page": (
            ["source_pages"],
            lambda: check_inflation_pages(landing.source_pages()),
        ),
        "policy_page": (
            ["source_pages"],
            lambda: check_policy_pages(landing.source_pages()),
        ),
        "run_report": (
            ["run_results"],
            lambda: parse_run_reports(landing.run_results()),
        ),
        "trade_report": (
            ["trade_sheet_rows"],
            lambda: _validate_reports(landing.trade_sheets()),
        ),
        "trade_workbook": (
            ["workbooks"],
            lambda: _validate_reports(landing.workbook_sheets()),
        ),
        "dictionary_file": (
            ["dict_sheet_rows", "dict_workbooks"],
            lambda: _validate_dictionaries(landing.dictionary_sheets(dt.MINYEAR)),
        ),
    }
    results = {
        kind: validate()
        for kind, (sources, validate) in validators.items()
        if landing.holds(*sources)
    }
    if not results:
        raise FileNotFoundError(f"{landing.root} holds no delivery")
    outcomes = (
        df.selectExpr(f"'{kind}' AS kind", "coalesce(reason, 'ok') AS outcome")
        for kind, df in results.items()
    )
    return (
        functools.reduce(DataFrame.union, outcomes)
        .groupBy("kind", "outcome")
        .agg(count("*").alias("deliveries"))
    )
