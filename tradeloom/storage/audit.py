"""Job runs and the audit log that records every step attempt.

The log is partitioned by run date and then by run, so reading a run's rows does not scan the full history.
It is append-only, so it can be used as a streaming source.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import functools
import hashlib
import logging
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tradeloom import schemas
from tradeloom.session import (
    create_small_file_atomically,
    to_arrow_table,
    create_empty_dataframe,
    meanwhile,
    path_exists,
    scratch_scope,
    run_concurrently,
)
from tradeloom.storage.table import BY_ENTRY, Table, TableSpec, WriteResult
from tradeloom.storage.warehouse import Warehouse
from tradeloom.vocabulary import ERROR, SUCCESS

logger = logging.getLogger(__name__)

AUDIT_LOG = TableSpec(
    "etl_log", f"{schemas.ETL_LOG}, run_id string, attempt int", BY_ENTRY
)


@dataclass
class Run:
    """A single run of a job for a given date.

    To restart an interrupted run, call :meth:`resume` with its date and ``run_id``.
    """

    warehouse: Warehouse
    run_date: dt.date
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    retries: int = 1
    retry_delay_seconds: float = 0.0
    _attempts: dict[str, int] = field(default_factory=dict, init=False, repr=False)
    _finished: set[str] = field(default_factory=set, init=False, repr=False)

    @classmethod
    def resume(
        cls, warehouse: Warehouse, run_date: dt.date, run_id: str, **options: float
    ) -> Run:
        """Resume a run from its audit rows, skipping successful steps and continuing the attempt numbering."""
        run = cls(warehouse, run_date, run_id, **options)
        for source_name, attempt, status in (
            run.audit_rows().select("source_name", "attempt", "status").collect()
        ):
            run._attempts[source_name] = max(attempt, run.attempts(source_name))
            if status == SUCCESS:
                run._finished.add(source_name)
        return run

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec`` in this run's warehouse."""
        return self.warehouse.table(spec)

    def quarantine(self, spec: TableSpec, rejected_df: DataFrame) -> WriteResult:
        """Write rejected rows to a quarantine table for inspection. A retry overwrites this run's earlier rows there."""
        return self.table(spec).append(rejected_df, self.run_id)

    def quarantining(
        self, spec: TableSpec, rejected_df: DataFrame
    ) -> contextlib.AbstractContextManager[None]:
        """Run :meth:`quarantine` in the background while the ``with`` block loads the valid rows."""
        return meanwhile(
            self.warehouse.spark, lambda: self.quarantine(spec, rejected_df)
        )

    def step(
        self, source_name: str, load_fn: Callable[[], WriteResult]
    ) -> WriteResult | None:
        """Call ``load_fn`` with retries and log every attempt. If the last attempt fails, its error propagates.

        Returns None for a step that had already succeeded before the run was resumed.
        """
        if source_name in self._finished:
            logger.info("%s: finished earlier in run %s", source_name, self.run_id)
            return None
        for _ in range(self.retries):
            try:
                return self._attempt(source_name, load_fn)
            except Exception:
                logger.exception("%s: failed, trying again", source_name)
                time.sleep(self.retry_delay_seconds)
        return self._attempt(source_name, load_fn)

    def steps_together(self, load_fns: Mapping[str, Callable[[], WriteResult]]) -> None:
        """Run independent steps concurrently. If one fails, the others still finish."""
        run_concurrently(
            self.warehouse.spark,
            [
                functools.partial(self.step, name, load_fn)
                for name, load_fn in load_fns.items()
            ],
        )

    @contextlib.contextmanager
    def watched(self, source_name: str) -> Iterator[None]:
        """Log and re-raise any exception from the ``with`` block, and clean up the scratch tables created in it."""
        start_time = time.monotonic()
        try:
            with scratch_scope(self.warehouse.spark):
                yield
        except BaseException as error:
            self.record(
                source_name,
                ERROR,
                0,
                f"{type(error).__name__}: {error}",
                time.monotonic() - start_time,
            )
            raise

    def record(
        self,
        source_name: str,
        status: str,
        row_count: int,
        message: str,
        runtime_seconds: float = 0.0,
    ) -> None:
        """Write one attempt to the audit log. No Spark job is needed, so this works even if the executors have failed."""
        attempt = self._attempts[source_name] = self.attempts(source_name) + 1
        logger.info(
            "%s: %s, %d rows in %.1f s", source_name, status, row_count, runtime_seconds
        )
        now = dt.datetime.now(dt.UTC)
        row = (
            self.run_date,
            source_name,
            row_count,
            status,
            message,
            runtime_seconds,
            now,
            self.run_id,
            attempt,
        )
        buffer = pa.BufferOutputStream()
        pq.write_table(to_arrow_table([row], AUDIT_LOG.schema), buffer)
        path = f"{self._own_folder()}/{uuid.uuid4().hex}.parquet"
        create_small_file_atomically(
            self.warehouse.spark, path, buffer.getvalue().to_pybytes()
        )

    def attempts(self, source_name: str) -> int:
        """Return the number of attempts this run has logged for a step."""
        return self._attempts.get(source_name, 0)

    def import_log_rows(self, log_df: DataFrame, label: str) -> WriteResult:
        """Import external log rows, such as history or another tool's reports. Reusing ``label`` overwrites them."""
        audit_df = log_df.selectExpr(
            "*", "CAST(NULL AS string) AS run_id", "CAST(NULL AS int) AS attempt"
        )
        return self._day().append(audit_df, self._entry(label))

    def audit_rows(self) -> DataFrame:
        """Return the audit log rows for this run."""
        spark = self.warehouse.spark
        folder = self._own_folder()
        if not path_exists(spark, folder):
            return create_empty_dataframe(spark, AUDIT_LOG.schema)
        return spark.read.schema(AUDIT_LOG.schema).parquet(folder)

    def _attempt(
        self, source_name: str, load_fn: Callable[[], WriteResult]
    ) -> WriteResult:
        start_time = time.monotonic()
        with self.watched(source_name):
            result = load_fn()
        self.record(
            source_name, SUCCESS, result.rows, "", time.monotonic() - start_time
        )
        return result

    def _day(self) -> Table:
        return self.table(
            replace(AUDIT_LOG, name=f"{AUDIT_LOG.name}/run_date={self.run_date}")
        )

    def _entry(self, label: str) -> str:
        return f"{label}-{hashlib.sha256(self.run_id.encode()).hexdigest()[:16]}"

    def _own_folder(self) -> str:
        return f"{self._day().path}/{BY_ENTRY.column}={self._entry('run')}"
