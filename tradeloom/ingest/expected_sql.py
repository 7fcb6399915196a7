"""DuckDB SQL for the expected output of the loaders."""

from tradeloom.functions.expected_sql import (
    parse_decimal_comma_sql,
    parse_money_sql,
    number,
    trim_sql,
)
from tradeloom.sources.expected_sql import READABLE_DICTIONARY_ROWS, SCAN_HTML_TABLES
from tradeloom.vocabulary import MONTH_NAMES

VALID_PAYLOADS = """
SELECT * FROM (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$[*]') END AS quotes FROM rate_payloads
)
WHERE len(quotes) > 0 AND list_bool_and(list_transform(quotes, lambda quote: coalesce(
    json_type(quote, '$.cc') IN ('VARCHAR', 'NULL') AND json_type(quote, '$.txt') IN ('VARCHAR', 'NULL')
    AND json_type(quote, '$.rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'NULL'), false)))
"""

DELIVERED_RATES = f"""
SELECT feed, payload_id, quote ->> 'cc' AS currency_code, quote ->> 'txt' AS currency_name,
       (quote ->> 'rate')::DOUBLE AS rate, run_date AS date
FROM (
    SELECT * FROM ({VALID_PAYLOADS})
    QUALIFY row_number() OVER (PARTITION BY feed, run_date ORDER BY landed_at DESC, payload_id DESC) = 1
), unnest(quotes) AS q(quote)
"""

LOAD_FX_DAILY = f"""
WITH delivered AS ({DELIVERED_RATES})
SELECT * FROM fx_daily WHERE date NOT IN (SELECT date FROM delivered)
UNION ALL SELECT * EXCLUDE (feed, payload_id) FROM delivered
"""

TRADE_FILE_VERDICTS = r"""
WITH files AS (
    SELECT source_file, file_idx, count(*) AS row_count, count(error) AS errors,
           min(row_idx) FILTER (contains(array_to_string(cells, '|'), ' ВСЬОГО:')) AS marker_row,
           coalesce(max(len(cells)), 0)::INT AS width,
           regexp_extract(source_file, '\d\d_\d{4}') AS long_form,
           regexp_extract(source_file, '\d\d_\d\d') AS short_form
    FROM trade_sheet_rows GROUP BY source_file, file_idx
)
SELECT source_file, file_idx, row_count, marker_row, width,
       CASE WHEN long_form != '' THEN long_form[4:] || '-' || long_form[:2]
            WHEN short_form != '' THEN '20' || short_form[4:] || '-' || short_form[:2]
            ELSE 'unknown' END AS period,
       CASE WHEN errors > 0 THEN 'unreadable'
            WHEN marker_row IS NULL THEN 'no_marker'
            WHEN width != 7 THEN 'bad_width'
            WHEN period[6:] NOT BETWEEN '01' AND '12' OR period[:4] = '0000' THEN 'bad_period'
            ELSE 'ok' END AS verdict
FROM files
"""

_FLATTENED_REPORTS = f"""
WITH labelled AS (
    SELECT *, nullif({trim_sql("cells[1]")}, '') AS label, regexp_matches(label, '^[0-9]') AS is_product
    FROM trade_sheet_rows JOIN ({TRADE_FILE_VERDICTS}) USING (source_file, file_idx)
    WHERE verdict = 'ok' AND row_idx >= marker_row
)
SELECT CASE WHEN label IS NOT NULL THEN cells[1] END AS name_complex,
       {parse_money_sql("cells[2]")} AS export_value_th_dol_usa,
       {number("cells[3]")} AS export_percent_to_period_of_prev_year,
       {number("cells[4]")} AS export_percent_of_total_volume,
       {parse_money_sql("cells[5]")} AS import_value_th_dol_usa,
       {number("cells[6]")} AS import_percent_to_period_of_prev_year,
       {number("cells[7]")} AS import_percent_of_total_volume,
       source_file, period, period[:4]::INT AS year, (period || '-01')::DATE AS date,
       CASE WHEN is_product THEN last_value(CASE WHEN NOT is_product THEN label END IGNORE NULLS)
           OVER (PARTITION BY source_file, file_idx ORDER BY row_idx) END AS group_label,
       CASE WHEN is_product THEN cells[1] END AS product_name,
       file_idx, row_idx, cells[2] AS export_text
FROM labelled
"""

LOAD_TRADE_REPORTS = f"""
SELECT * EXCLUDE (export_text) FROM ({_FLATTENED_REPORTS}) WHERE export_value_th_dol_usa IS NOT NULL
"""

TRADE_REJECTED_ROWS = f"""
SELECT source_file, file_idx, row_idx, period, name_complex, group_label, export_text, import_value_th_dol_usa,
       CASE WHEN {trim_sql("export_text")} != '' THEN 'not_numeric' ELSE 'missing' END AS reason
FROM ({_FLATTENED_REPORTS}) WHERE export_value_th_dol_usa IS NULL
"""


def _replace_years_sql(table: str, batch_sql: str) -> str:
    return f"""
    WITH batch AS (SELECT * EXCLUDE (file_idx, row_idx) FROM ({batch_sql}))
    SELECT * FROM {table} WHERE year NOT IN (SELECT year FROM batch) UNION ALL SELECT * FROM batch
    """


TRADE_REPLACE_YEAR = _replace_years_sql("trade_raw", LOAD_TRADE_REPORTS)

LOAD_PRODUCT_DICTIONARY = f"""
WITH labelled AS (
    SELECT *, {trim_sql("cells[1]")} AS label, regexp_matches(label, '^[^0-9]') AS is_header
    FROM ({READABLE_DICTIONARY_ROWS}) WHERE row_idx > 0
)
SELECT cells[1] AS name_complex, cells[8] AS name_complex_eng, source_file, year,
       CASE WHEN NOT is_header THEN last_value(CASE WHEN is_header THEN label END IGNORE NULLS)
           OVER (PARTITION BY year ORDER BY file_idx, row_idx) END AS group_name,
       file_idx, row_idx
FROM labelled
"""

DICTIONARY_REPLACE_YEAR = _replace_years_sql(
    "product_dict_raw", LOAD_PRODUCT_DICTIONARY
)

_PAGE_CELLS = f"""
SELECT page_id, kind, area, fetched_at, row_idx, col_idx, cell_text, {parse_decimal_comma_sql("cell_text")} AS value
FROM ({SCAN_HTML_TABLES}) JOIN source_pages USING (page_id)
"""
_LATEST_PAGE = "QUALIFY row_number() OVER (PARTITION BY area ORDER BY fetched_at DESC, page_id DESC) = 1"

INFLATION_OF_ALL_YEARS = f"""
WITH cells AS (SELECT * FROM ({_PAGE_CELLS}) WHERE kind = 'inflation'),
months AS (
    SELECT page_id, col_idx, cell_text AS month_ua, list_position({list(MONTH_NAMES)}, cell_text) AS month
    FROM cells WHERE row_idx = 0 AND month IS NOT NULL
),
years AS (SELECT page_id, row_idx, cell_text AS year_text FROM cells WHERE row_idx > 0 AND col_idx = 0),
figures AS (SELECT * FROM cells JOIN months USING (page_id, col_idx) WHERE row_idx > 0 AND cell_text != ''),
chosen AS (
    SELECT page_id FROM source_pages
    WHERE page_id IN (SELECT page_id FROM months)
      AND page_id NOT IN (SELECT page_id FROM years WHERE NOT regexp_full_match(year_text, '[0-9]{{4}}'))
      AND page_id NOT IN (SELECT page_id FROM figures WHERE value IS NULL)
    {_LATEST_PAGE}
)
SELECT area, try_cast(year_text AS INT) AS year, month_ua, value AS inflation, month,
       make_date(try_cast(year_text AS INT), month, 1) AS date, printf('01.%02d.%s', month, year_text) AS date_s
FROM figures JOIN chosen USING (page_id) JOIN years USING (page_id, row_idx)
"""

LOAD_INFLATION_MONTHLY = f"SELECT * FROM ({INFLATION_OF_ALL_YEARS}) WHERE year = 2025"

POLICY_RATE_CHANGES = rf"""
WITH cells AS (SELECT * FROM ({_PAGE_CELLS}) WHERE kind = 'policy'),
chosen AS (
    SELECT page_id FROM cells GROUP BY page_id, area, fetched_at
    HAVING max(col_idx) = 2 AND NOT bool_or(row_idx > 0 AND col_idx = 1 AND cell_text != '' AND value IS NULL)
    {_LATEST_PAGE}
),
changes AS (
    SELECT area, row_idx, max(value) FILTER (col_idx = 1) AS rate_pct,
           try_strptime(regexp_extract(max(cell_text) FILTER (col_idx = 0), '\d\d\.\d\d\.\d{{4}}'), '%d.%m.%Y')::DATE
               AS start_date
    FROM cells JOIN chosen USING (page_id) WHERE row_idx > 0 GROUP BY area, row_idx
)
SELECT area, start_date, rate_pct FROM changes WHERE start_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY area, start_date ORDER BY row_idx DESC) = 1
"""

LOAD_POLICY_RATE_DAILY = f"""
WITH recent AS (SELECT * FROM ({POLICY_RATE_CHANGES}) WHERE year(start_date) >= 2024),
days AS (SELECT area, DATE '2025-01-01' + unnest(range(365))::INT AS date FROM (SELECT DISTINCT area FROM recent))
SELECT days.area, date, arg_max_null(rate_pct, start_date) AS rate_pct
FROM days JOIN recent ON days.area = recent.area AND start_date <= date
GROUP BY ALL HAVING arg_max_null(rate_pct, start_date) IS NOT NULL
"""


def audit_rows_sql(relation: str) -> str:
    """Return SQL that builds audit rows from the run reports in ``relation``."""
    return f"""
    SELECT doc_id, (n - 1)::INT AS position, run_date AS etl_date,
           'dbt_' || coalesce(regexp_extract(nullif(result ->> 'unique_id', ''), '[^.]*$'), 'unknown_model')
               AS source_name,
           coalesce((result ->> '$.adapter_response.rows_affected')::BIGINT, 0) AS records_loaded,
           coalesce(upper(result ->> 'status'), 'UNKNOWN') AS status,
           coalesce(result ->> 'message', '') AS message,
           coalesce((result ->> 'execution_time')::DOUBLE, 0) AS runtime_seconds
    FROM {relation},
         unnest(CASE WHEN json_valid(body) THEN json_extract(body, '$.results[*]') END) WITH ORDINALITY AS r(result, n)
    """


LOG_RUN_RESULTS = audit_rows_sql("run_results")
