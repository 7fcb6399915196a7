"""Audited ingestion steps. Each step reads its own input, so missing input is logged like any other failure."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame

from tradeloom.ingest.country_lists import LISTS, store_list
from tradeloom.ingest.dictionary import load_dictionary
from tradeloom.ingest.indicators import PolicyCalendar, load_inflation, load_policy_rate
from tradeloom.ingest.rates import load_rates
from tradeloom.ingest.trade_reports import load_reports
from tradeloom.session import run_concurrently
from tradeloom.sources.landing import LandingZone
from tradeloom.storage.audit import Run
from tradeloom.storage.table import TableSpec, WriteResult
from tradeloom.storage.warehouse import PRODUCT_DICT_RAW, TRADE_RAW
from tradeloom.vocabulary import MODEL_PREFIX


def run_rates_step(run: Run, landing: LandingZone) -> WriteResult | None:
    """Overwrite the daily exchange rate table for the dates in the input."""
    return run.step("exchange_rate", lambda: load_rates(run, landing.rate_payloads()))


def run_reports_step(
    run: Run, landing: LandingZone, target: TableSpec = TRADE_RAW
) -> WriteResult | None:
    """Overwrite the raw trade table for the years in the input."""
    return run.step(
        "trade_data", lambda: load_reports(run, landing.trade_sheets(), target)
    )


def run_workbooks_step(
    run: Run, landing: LandingZone, target: TableSpec = TRADE_RAW
) -> WriteResult | None:
    """Overwrite the raw trade table for the years in the input, reading only the workbook files."""
    return run.step(
        "trade_workbooks", lambda: load_reports(run, landing.workbook_sheets(), target)
    )


def run_dictionary_step(
    run: Run, landing: LandingZone, target: TableSpec = PRODUCT_DICT_RAW
) -> WriteResult | None:
    """Overwrite the raw dictionary table for the years in the input."""
    year = run.run_date.year
    return run.step(
        "trade_dictionary",
        lambda: load_dictionary(run, landing.dictionary_sheets(year), target),
    )


def run_inflation_step(
    run: Run, landing: LandingZone, year: int | None
) -> WriteResult | None:
    """Overwrite the inflation table."""
    return run.step(
        "inflation", lambda: load_inflation(run, landing.source_pages(), year)
    )


def run_policy_rate_step(
    run: Run, landing: LandingZone, calendar: PolicyCalendar
) -> WriteResult | None:
    """Overwrite the daily policy-rate table."""
    return run.step(
        "policy_rate", lambda: load_policy_rate(run, landing.source_pages(), calendar)
    )


def list_step(
    run: Run, spec: TableSpec, read: Callable[[], DataFrame]
) -> WriteResult | None:
    """Overwrite a reference list. An invalid header or malformed line fails the step and leaves the table unchanged."""
    return run.step(
        MODEL_PREFIX + spec.name, lambda: store_list(run.table(spec), read())
    )


def run_reference_list_steps(run: Run, landing: LandingZone) -> None:
    """Overwrite both manually maintained reference lists concurrently."""
    readers = {
        spec: functools.partial(landing.hand_kept_list, spec.name) for spec in LISTS
    }
    run_concurrently(
        landing.spark,
        [
            functools.partial(list_step, run, spec, read)
            for spec, read in readers.items()
        ],
    )
