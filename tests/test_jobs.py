"""End-to-end tests for the jobs and the CLI, from landing zone to marts."""

from __future__ import annotations

import shutil
import uuid

import pytest

from tests import samples
from tests.support import RUN_DATE, assert_matches_sql, assert_rows, collect_tuples
from tradeloom import session
from tradeloom.cli import main
from tradeloom.ingest.expected_sql import (
    LOAD_FX_DAILY,
    LOAD_INFLATION_MONTHLY,
    TRADE_REPLACE_YEAR,
)
from tradeloom.models import expected_sql as models_sql
from tradeloom.plans import queries
from tradeloom.sources.tables import read_table
from tradeloom.storage import warehouse as tables
from tradeloom.storage.audit import AUDIT_LOG, Run
from tradeloom.storage.warehouse import Warehouse
from tradeloom.streaming.expected_sql import STREAM_ETL_HEALTH_HOURLY
from tradeloom.streaming.monitoring import HOURLY_HEALTH


def test_daily_ingest_resumes_from_failed_step(spark, tiny_dir, tmp_path):
    warehouse = Warehouse.working_copy(
        spark, tiny_dir, tables.FX_DAILY, tables.TRADE_RAW
    )
    history_import = Run(warehouse, RUN_DATE).import_log_rows(
        read_table(spark, tiny_dir, "etl_log"), "history"
    )
    command = f"daily-ingest --run-date {RUN_DATE} --run-id night --retry-delay 0 --landing {tmp_path}".split()
    command += ["--warehouse", warehouse.root]

    shutil.copy(f"{tiny_dir}/rate_payloads.parquet", tmp_path)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        main(command)
    assert_matches_sql(warehouse.read(tables.TRADE_RAW), tiny_dir, "FROM trade_raw")

    shutil.copy(f"{tiny_dir}/trade_sheet_rows.parquet", tmp_path)
    assert main(command) == 0
    assert_matches_sql(warehouse.read(tables.FX_DAILY), tiny_dir, LOAD_FX_DAILY)
    assert_matches_sql(warehouse.read(tables.TRADE_RAW), tiny_dir, TRADE_REPLACE_YEAR)
    audit_log_df = warehouse.read(AUDIT_LOG)
    assert audit_log_df.count() == history_import.rows + 4
    assert_rows(
        audit_log_df.filter("run_id = 'night'").select(
            "source_name", "attempt", "status"
        ),
        [
            ("exchange_rate", 1, "SUCCESS"),
            ("trade_data", 1, "ERROR"),
            ("trade_data", 2, "ERROR"),
            ("trade_data", 3, "SUCCESS"),
        ],
    )


@pytest.mark.parametrize("command", ["check", "model-refresh", "model-update"])
def test_command_raises_on_empty_warehouse(warehouse, tiny_dir, command):
    options = (
        []
        if command == "check"
        else ["--run-date", str(RUN_DATE), "--retries", "0", "--landing", tiny_dir]
    )
    with pytest.raises(FileNotFoundError, match="has no table"):
        main([command, "--warehouse", warehouse.root, *options])


def test_indicator_ingest_loads_last_complete_year(warehouse, tiny_dir):
    command = f"indicator-ingest --run-date {RUN_DATE} --retries 0 --landing {tiny_dir} --warehouse {warehouse.root}"
    assert main(command.split()) == 0
    assert_matches_sql(
        warehouse.read(tables.INFLATION_MONTHLY), tiny_dir, LOAD_INFLATION_MONTHLY
    )
    assert (
        warehouse.read(tables.POLICY_RATE_DAILY)
        .filter(f"date > '{RUN_DATE}'")
        .isEmpty()
    )


def test_landing_to_marts_builds_marts_and_check_reports_unmatched_country(
    warehouse, tmp_path, capsys
):
    samples.write_landing_files(tmp_path / "landing")
    command = f"landing-to-marts --run-date 2025-03-01 --retries 0 --landing {tmp_path}/landing".split()
    for _ in range(2):
        assert main([*command, "--warehouse", warehouse.root]) == 0
    summary_df = warehouse.read(tables.MART_TRADE_SUMMARY)
    assert_rows(
        summary_df.select(
            "name_en",
            "export_value_month",
            "median_rate_to_uah",
            "median_rate_change_ratio",
        ),
        [
            ("Alphaland", 60, 40.0, None),
            ("Alphaland", 55, 42.0, 1.05),
            (None, 40, 40.0, None),
            (None, -5, 42.0, 1.05),
        ],
    )
    product_counts_df = (
        warehouse.read(tables.MART_PRODUCT_LOCATION)
        .groupBy("subgroup_eng", "group_name")
        .count()
    )
    assert_rows(
        product_counts_df, [("horses", "I. Тварини", 2), ("grain", "I. Тварини", 4)]
    )

    assert main(["check", "--warehouse", warehouse.root]) == 1
    report = capsys.readouterr().out
    assert "not_null mart_trade_summary.country_id: 2 failures" in report
    assert "49 of 54 data tests passed" in report


def test_stream_command_processes_backlog(warehouse, tiny_dir):
    assert (
        main(
            [
                "stream",
                "hourly-health",
                "--landing",
                tiny_dir,
                "--warehouse",
                warehouse.root,
            ]
        )
        == 0
    )
    assert_matches_sql(
        warehouse.read(HOURLY_HEALTH), tiny_dir, STREAM_ETL_HEALTH_HOURLY
    )


def test_query_command_reads_warehouse_tables(spark, tiny_dir, tmp_path):
    warehouse = Warehouse.working_copy(
        spark, tiny_dir, *tables.RAW_TABLES, tables.COUNTRY, tables.COUNTRY_ALIAS
    )
    assert (
        main(
            [
                "query",
                "mart_trade_summary",
                "--tables",
                warehouse.root,
                "--output",
                f"{tmp_path}/mart",
            ]
        )
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/mart"), tiny_dir, models_sql.MART_TRADE_SUMMARY
    )
