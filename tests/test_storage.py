"""Tests for table write modes, the audit log and scratch storage."""

from __future__ import annotations

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnotnull

from tests.support import RUN_DATE, assert_rows, list_parquet_files
from tradeloom.session import (
    create_local_dataframe,
    materialize,
    path_exists,
    get_scratch_root,
)
from tradeloom.storage.audit import AUDIT_LOG, Run
from tradeloom.storage.table import (
    BY_ENTRY,
    BY_YEAR,
    SINGLE_PARTITION,
    TableSpec,
    WriteResult,
)

SCHEMA = "key string, year int, value int"
HISTORY = [("a", 2024, 1), ("a", 2025, 1), ("b", 2025, 2), (None, 2025, 3)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_dataframe(spark, values, SCHEMA)


@pytest.fixture
def table(warehouse, rows):
    facts_table = warehouse.table(TableSpec("facts", SCHEMA, BY_YEAR))
    assert facts_table.read().isEmpty()
    assert facts_table.replace(rows(*HISTORY)) == WriteResult(4, [2024, 2025])
    return facts_table


def test_replace_partitions_is_idempotent_and_preserves_other_partitions(table, rows):
    files_before = list_parquet_files(f"{table.path}/year=2024")
    for _ in range(2):
        assert table.replace_partitions(
            rows(("c", 2025, 7), ("c", 2025, 7))
        ) == WriteResult(2, [2025])
    assert table.replace_partitions(rows()) == WriteResult(0, [])
    assert_rows(table.read(), [("a", 2024, 1), ("c", 2025, 7), ("c", 2025, 7)])
    assert list_parquet_files(f"{table.path}/year=2024") == files_before


@pytest.mark.parametrize("layout", [BY_YEAR, SINGLE_PARTITION])
def test_publish_overwrites_entire_table(warehouse, rows, layout):
    spec = TableSpec("facts", SCHEMA, layout)
    warehouse.publish(spec, rows(*HISTORY))
    assert_rows(warehouse.publish(spec, rows(("c", 2025, 7))), [("c", 2025, 7)])
    assert warehouse.publish(spec, rows()).isEmpty()


@pytest.mark.parametrize("layout", [BY_YEAR, SINGLE_PARTITION])
def test_failed_write_preserves_existing_data(spark, warehouse, rows, layout):
    table = warehouse.table(TableSpec("facts", SCHEMA, layout))
    table.replace(rows(*HISTORY))
    files_before = list_parquet_files(table.path)
    failing_expr = "int(if(id = 999, raise_error('stopped'), id)) AS value"
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(1_000, numPartitions=4).selectExpr(
                "'x' AS key", "2025 AS year", failing_expr
            )
        )
    assert files_before <= list_parquet_files(table.path)
    assert_rows(table.read(), HISTORY)


def test_upsert_replaces_matching_keys_and_keeps_batch_duplicates(table, rows):
    files_before = list_parquet_files(f"{table.path}/year=2024")
    batch = [("b", 2025, 3), ("c", 2025, 4), ("c", 2025, 5), (None, 2025, 6)]
    for _ in range(2):
        assert table.upsert(rows(*batch), ["key", "year"]) == WriteResult(4, [2025])
    table.upsert(rows(), ["key", "year"])
    assert_rows(table.read(), [*HISTORY[:2], *batch])
    assert list_parquet_files(f"{table.path}/year=2024") == files_before


def test_upsert_recovers_staged_partition_after_interrupted_commit(table, rows):
    complete_dir = Path(table.path, ".spark-staging-1")
    incomplete_dir = Path(table.path, ".spark-staging-2")
    shutil.copytree(f"{table.path}/year=2025", incomplete_dir / "year=2030")
    shutil.copytree(f"{table.path}/year=2025", complete_dir / "year=2024")
    Path(table.path, "year=2025").rename(complete_dir / "year=2025")
    (complete_dir / "_SUCCESS").touch()
    table.upsert(rows(("c", 2025, 4)), ["key", "year"])
    assert_rows(table.read(), [*HISTORY, ("c", 2025, 4)])


def test_upsert_newer_replaces_only_older_versions(table, rows):
    for _ in range(2):
        table.upsert_newer(
            rows(("a", 2025, 5), ("a", 2025, 5), ("b", 2025, 1)),
            ["key", "year"],
            ["value"],
        )
    assert_rows(table.read([2025]), [("a", 2025, 5), ("a", 2025, 5), *HISTORY[2:]])


def test_new_partitions_excludes_existing_partitions(table, rows):
    assert_rows(
        table.new_partitions(rows(("x", 2025, 0), ("y", 2026, 0))), [("y", 2026, 0)]
    )


def test_append_is_idempotent_only_with_entry_id(warehouse, rows):
    table = warehouse.table(TableSpec("journal", SCHEMA, BY_ENTRY))
    table.append(rows())
    assert not list_parquet_files(table.path)
    for entry_id in (None, None, "batch-1", "batch-1"):
        table.append(rows(("a", 2025, 1)), entry_id)
    assert table.read().count() == 3


def _make_loader(*outcomes):
    remaining = list(outcomes)

    def load() -> WriteResult:
        outcome = remaining.pop(0)
        if isinstance(outcome, BaseException):
            raise outcome
        return WriteResult(outcome, [])

    return load


def _attempts(run: Run):
    return run.audit_rows().select(
        "source_name", "attempt", "status", "records_loaded", "message"
    )


def test_failed_step_is_logged_and_retried_once(run):
    assert run.step("flaky", _make_loader(OSError("down"), 7)).rows == 7
    with pytest.raises(OSError, match="still"):
        run.step("broken", _make_loader(OSError("down"), OSError("still"), 1))
    assert_rows(
        _attempts(run),
        [
            ("flaky", 1, "ERROR", 0, "OSError: down"),
            ("flaky", 2, "SUCCESS", 7, ""),
            ("broken", 1, "ERROR", 0, "OSError: down"),
            ("broken", 2, "ERROR", 0, "OSError: still"),
        ],
    )
    has_timing = (
        (col("etl_date") == RUN_DATE)
        & (col("runtime_seconds") >= 0)
        & isnotnull("executed_at")
    )
    assert run.audit_rows().filter(has_timing).count() == 4


def test_system_exit_is_logged_verbatim_and_not_retried(run):
    message = 'it\'s \\ "quoted" ${x} :name\n'
    with pytest.raises(SystemExit):
        run.step("stopped", _make_loader(SystemExit(message), 1))
    assert_rows(_attempts(run), [("stopped", 1, "ERROR", 0, f"SystemExit: {message}")])


def test_only_resumed_runs_skip_completed_steps(warehouse):
    first_run = Run(warehouse, RUN_DATE, retries=0)
    with pytest.raises(OSError):
        first_run.steps_together(
            {"second": _make_loader(OSError("down")), "first": _make_loader(3)}
        )
    resumed_run = Run.resume(warehouse, RUN_DATE, first_run.run_id)
    assert resumed_run.step("first", _make_loader()) is None
    resumed_run.step("second", _make_loader(4))
    assert Run(warehouse, RUN_DATE).step("first", _make_loader(5)).rows == 5
    expected = [
        ("first", 1, "SUCCESS", 3),
        ("second", 1, "ERROR", 0),
        ("second", 2, "SUCCESS", 4),
    ]
    assert_rows(_attempts(resumed_run).drop("message"), expected)


def test_run_writes_and_reads_only_its_own_audit_partition(warehouse):
    run = Run(warehouse, RUN_DATE, "night / 1")
    other_run = Run(warehouse, RUN_DATE)
    for step in "abc":
        run.step(step, _make_loader(1))
        other_run.step(step, _make_loader(1))
    assert len(list(Path(warehouse.root).glob(f"etl_log/run_date={RUN_DATE}/*"))) == 2
    assert (
        len(run.audit_rows().inputFiles()) == 3
        and warehouse.read(AUDIT_LOG).count() == 6
    )


def test_materialize_writes_to_scratch_root(spark, rows):
    assert all(
        get_scratch_root(spark).removeprefix("file:") in path
        for path in materialize(rows(*HISTORY)).inputFiles()
    )


def test_step_cleans_up_only_its_own_scratch_tables(run, rows):
    existing_df = materialize(rows(*HISTORY))
    step_files = []

    def load() -> WriteResult:
        step_files.extend(materialize(existing_df).inputFiles())
        return WriteResult(0, [])

    run.step("load", load)
    assert step_files and not any(
        path_exists(run.warehouse.spark, path) for path in step_files
    )
    assert_rows(existing_df, HISTORY)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
