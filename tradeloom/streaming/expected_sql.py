"""DuckDB SQL for the expected contents of the streaming tables after all input has been processed."""

from tradeloom.functions.expected_sql import trim_sql
from tradeloom.ingest.expected_sql import DELIVERED_RATES, audit_rows_sql
from tradeloom.models.expected_sql import COUNTRY_LINE, LATEST_FIRST

STREAM_FX_INGEST = DELIVERED_RATES

STREAM_FX_MONTHLY_MEDIAN = """
SELECT currency_code, date_trunc('month', date)::DATE AS month_date, count(*) AS rate_count, max(date) AS last_date,
       median(rate) AS median_rate
FROM fx_daily WHERE currency_code IS NOT NULL AND isfinite(rate) GROUP BY ALL
"""

STREAM_TRADE_COUNTRY_FLOWS = f"""
WITH latest AS (
    SELECT name_complex AS country, year, period,
           export_value_th_dol_usa AS export_runtotal, import_value_th_dol_usa AS import_runtotal
    FROM trade_raw WHERE {COUNTRY_LINE} AND {trim_sql("name_complex")} NOT IN ('Різне', 'ВСЬОГО:')
    QUALIFY row_number() OVER (PARTITION BY name_complex, year, period ORDER BY {LATEST_FIRST}) = 1
)
SELECT *, (export_runtotal - coalesce(lag(export_runtotal) OVER months, 0))::DECIMAL(24, 6) AS exports,
       (import_runtotal - coalesce(lag(import_runtotal) OVER months, 0))::DECIMAL(24, 6) AS imports
FROM latest WINDOW months AS (PARTITION BY country, year ORDER BY period)
"""

STREAM_RUN_RESULTS_TOTALS = f"""
WITH distinct_reports AS (SELECT run_date, body, min(doc_id) AS doc_id FROM run_results GROUP BY ALL)
SELECT etl_date, source_name, count(*) AS runs, count(*) FILTER (status = 'ERROR') AS failures,
       coalesce(sum(records_loaded) FILTER (records_loaded > 0), 0)::BIGINT AS records_loaded,
       max(runtime_seconds) AS max_runtime
FROM ({audit_rows_sql("distinct_reports")}) GROUP BY 1, 2
"""

STREAM_ETL_HEALTH_HOURLY = """
SELECT interval_start, interval_start + INTERVAL 1 HOUR AS interval_end, count(*) AS runs,
       count(*) FILTER (upper(status) = 'ERROR') AS failures, failures / runs AS failure_rate,
       coalesce(sum(records_loaded), 0)::BIGINT AS records_loaded
FROM (
    SELECT *, to_timestamp(900 * (floor(epoch_us(executed_at) / 900e6) - unnest(range(4)))) AS interval_start
    FROM etl_log
)
GROUP BY interval_start
"""

STREAM_ETL_RETRY_MATCH = """
SELECT failure.source_name, failure.etl_date, failure.executed_at AS failed_at, min(retry.executed_at) AS repaired_at,
       (epoch_us(repaired_at) - epoch_us(failed_at)) / 1e6 AS wait_seconds
FROM etl_log AS failure
LEFT JOIN etl_log AS retry
  ON retry.source_name = failure.source_name AND retry.etl_date = failure.etl_date AND upper(retry.status) = 'SUCCESS'
 AND retry.executed_at > failure.executed_at AND retry.executed_at <= failure.executed_at + INTERVAL 15 MINUTE
WHERE upper(failure.status) = 'ERROR' AND NOT starts_with(failure.source_name, 'dbt_')
GROUP BY 1, 2, 3
"""
