"""Helpers for running streaming queries with checkpoints stored alongside their output tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tradeloom.session import scratch_scope
from tradeloom.storage.table import TableSpec
from tradeloom.storage.warehouse import Warehouse


def build_stream_writer(
    stream_df: DataFrame,
    warehouse: Warehouse,
    target: TableSpec,
    process_batch: Callable[[DataFrame, int], object],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch and its ID to ``process_batch`` and resumes from its checkpoint.

    Start it with a trigger of your choice, or pass it to :func:`run_available_now`.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            process_batch(batch_df, batch_id)

    checkpoint_path = warehouse.path(f"_streams/{target.name}")
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(process_batch_with_cleanup)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
