"""Convert external dbt run reports into audit log rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    expr,
    lit,
    posexplode,
    upper,
    zeroifnull,
)

from tradeloom import schemas
from tradeloom.functions.documents import parse_document
from tradeloom.functions.text import last_segment
from tradeloom.operators.projection import with_evaluated
from tradeloom.session import materialize
from tradeloom.storage.audit import Run
from tradeloom.storage.table import BY_ENTRY, TableSpec
from tradeloom.vocabulary import ERROR, MODEL_PREFIX

logger = logging.getLogger(__name__)

SOURCE_NAME = "run_results"

QUARANTINED_REPORTS = TableSpec(
    "quarantine/run_results", f"{schemas.RUN_RESULTS}, reason string", BY_ENTRY
)

_REPORT_SCHEMA = """struct<results array<struct<
    unique_id string, status string, execution_time double, message string,
    adapter_response struct<rows_affected bigint>
>>>"""

# Defaults for results with a missing model name or status.
UNKNOWN_MODEL = "unknown_model"
UNKNOWN_STATUS = "UNKNOWN"


def parse_run_reports(reports_df: DataFrame) -> DataFrame:
    """Parse each JSON report into ``results``, or set a rejection ``reason`` if it is invalid.

    ``body`` is retained only for invalid reports.
    """
    reason_sql = r"""CASE WHEN coalesce(trim(body), '') = '' THEN 'empty_body'
                      WHEN parsed.well_formed IS NULL THEN 'malformed_json'
                      WHEN body NOT RLIKE r'\A\s*\{' THEN 'not_an_object' END"""
    return (
        with_evaluated(reports_df, parsed=parse_document("body", _REPORT_SCHEMA))
        .withColumn("reason", expr(reason_sql))
        .selectExpr(
            "* EXCEPT (body, parsed)",
            "if(reason IS NULL, NULL, body) AS body",
            "if(reason IS NULL, parsed.content.results, NULL) AS results",
        )
    )


def build_audit_rows(
    parsed_df: DataFrame, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Build one audit row per result, with its report's ``key_cols``. Defaults also apply to explicit nulls."""
    model_name = last_segment("result.unique_id", UNKNOWN_MODEL)
    return parsed_df.select(
        *key_cols, "run_date", posexplode("results").alias("position", "result")
    ).select(
        *key_cols,
        "position",
        col("run_date").alias("etl_date"),
        concat(lit(MODEL_PREFIX), model_name).alias("source_name"),
        zeroifnull("result.adapter_response.rows_affected").alias("records_loaded"),
        coalesce(upper("result.status"), lit(UNKNOWN_STATUS)).alias("status"),
        coalesce("result.message", lit("")).alias("message"),
        zeroifnull("result.execution_time").alias("runtime_seconds"),
    )


def log_reports(run: Run, reports_df: DataFrame) -> DataFrame:
    """Append the reports' results to the audit log with the write timestamp, and return them.

    Invalid reports do not fail the batch. They are quarantined and logged as an error under ``SOURCE_NAME``.
    """
    parsed_df = materialize(parse_run_reports(reports_df))
    quarantined = run.quarantine(
        QUARANTINED_REPORTS, parsed_df.filter("reason IS NOT NULL")
    )
    audit_df = build_audit_rows(parsed_df)
    run.import_log_rows(
        audit_df.withColumn("executed_at", current_timestamp()), "reports"
    )
    if quarantined.rows:
        message = f"{quarantined.rows} run reports are unreadable; see {run.table(QUARANTINED_REPORTS).path}"
        logger.error(message)
        run.record(SOURCE_NAME, ERROR, 0, message)
    return audit_df
