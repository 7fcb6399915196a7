"""Streaming ingestion and aggregation of exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from tradeloom import schemas
from tradeloom.functions.numbers import is_finite
from tradeloom.ingest.rates import REJECTED_PAYLOADS, check_payloads, delivered_rates
from tradeloom.operators.medians import compute_exact_medians
from tradeloom.session import materialize_with_metrics, meanwhile
from tradeloom.storage.table import TableSpec, WriteResult, by_day, by_month
from tradeloom.storage.warehouse import Warehouse
from tradeloom.streaming.runner import build_stream_writer

FEED_RATES = TableSpec(
    "feed_rates",
    f"feed string, payload_id bigint, {schemas.FX_DAILY}, landed_at timestamp",
    by_day("date"),
)
RATE_COUNTS = TableSpec(
    "live_rate_counts",
    "currency_code string, month_date date, rate double, rate_count bigint, last_date date, batch bigint",
    by_month("month_date"),
)
LIVE_MEDIANS = TableSpec(
    "live_monthly_medians",
    "currency_code string, month_date date, rate_count bigint, last_date date, median_rate double",
    by_month("month_date"),
)


def upsert_payloads(
    warehouse: Warehouse, payloads: DataFrame, write_id: str
) -> WriteResult:
    """Upsert quotes from the latest valid payload per feed and date; quarantine invalid payloads under ``write_id``.

    Returns the quote count and date partitions of the valid payloads.
    """
    validated_df, metrics = materialize_with_metrics(
        check_payloads(payloads),
        rows=expr("coalesce(sum(array_size(quotes)), 0)"),
        partitions=expr("collect_set(if(reason IS NULL, run_date, NULL))"),
    )
    rejected_df = validated_df.filter("reason IS NOT NULL")
    quotes_df = delivered_rates(validated_df)
    with meanwhile(
        warehouse.spark,
        lambda: warehouse.table(REJECTED_PAYLOADS).append(rejected_df, write_id),
    ):
        version_cols = ["landed_at", "payload_id"]
        return warehouse.table(FEED_RATES).upsert_newer(
            quotes_df, ["feed", "date"], version_cols, WriteResult(**metrics)
        )


def ingest_payloads(payloads: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Apply :func:`upsert_payloads` to each micro-batch. Invalid or stale payloads never overwrite existing rows."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_payloads(warehouse, batch_df, f"{FEED_RATES.name}-{batch_id}")

    return build_stream_writer(payloads, warehouse, FEED_RATES, process_batch)


def track_monthly_medians(
    fx_daily: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the exact monthly median rate for each currency.

    A median cannot be updated from its previous value, so each micro-batch stores a count per rate, and the affected
    months are recomputed from all stored counts. Replays are idempotent because a batch overwrites its own counts.
    """
    group_cols = ["currency_code", "month_date"]
    agg_exprs = [
        F.sum("rate_count").alias("rate_count"),
        F.max("last_date").alias("last_date"),
    ]
    counts_table = warehouse.table(RATE_COUNTS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts_df = (
            batch_df.groupBy(*group_cols, "rate")
            .agg(*agg_exprs)
            .withColumn("batch", lit(batch_id).cast("bigint"))
        )
        affected_partitions = counts_table.upsert(
            batch_counts_df, ["month_date", "batch"]
        ).partitions
        counts_df = counts_table.read(affected_partitions).withColumnRenamed(
            "rate", "median_rate"
        )
        medians_df = compute_exact_medians(
            counts_df, group_cols, ["median_rate"], weight="rate_count"
        )
        warehouse.table(LIVE_MEDIANS).replace_partitions(
            counts_df.groupBy(*group_cols).agg(*agg_exprs).join(medians_df, group_cols)
        )

    rates_df = fx_daily.filter(
        isnotnull("currency_code") & is_finite("rate")
    ).selectExpr(
        "currency_code",
        "trunc(date, 'month') AS month_date",
        "rate",
        "1 AS rate_count",
        "date AS last_date",
    )
    return build_stream_writer(rates_df, warehouse, LIVE_MEDIANS, process_batch)
