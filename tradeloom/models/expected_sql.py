"""DuckDB SQL for the models' expected output. The query builders accept any relation in place of a raw table."""

from tradeloom.functions.expected_sql import (
    EXCLUDED_LABELS_SQL,
    product_code_sql,
    normalize_label_sql,
    total,
    trim_sql,
)
from tradeloom.ingest.expected_sql import (
    LOAD_FX_DAILY,
    LOAD_PRODUCT_DICTIONARY,
    LOAD_TRADE_REPORTS,
)

COUNTRY_LINE = "group_label IS NULL AND product_name IS NULL"
PRODUCT_LINE = "group_label IS NOT NULL AND product_name IS NOT NULL"
SERIES_ORDER = (
    "period, source_file, export_value_th_dol_usa, import_value_th_dol_usa NULLS FIRST"
)
LATEST_FIRST = "source_file DESC, export_value_th_dol_usa DESC, import_value_th_dol_usa DESC NULLS LAST"


def _monthly_delta_sql(ytd_col: str) -> str:
    return f"({ytd_col} - coalesce(lag({ytd_col}) OVER series, 0))::DECIMAL(24, 6)"


_FLOW_COLUMNS = f"""
export_value_th_dol_usa AS export_value_th_dol_usa_runtotal,
import_value_th_dol_usa AS import_value_th_dol_usa_runtotal,
year, period, date,
{_monthly_delta_sql("export_value_th_dol_usa")} AS export_value_month, {_monthly_delta_sql("import_value_th_dol_usa")} AS import_value_month
"""


def _series_window_sql(label_cols: str) -> str:
    return f"series AS (PARTITION BY {label_cols}, year ORDER BY {SERIES_ORDER})"


def country_flows(trade_relation: str) -> str:
    """Return SQL for monthly flows per country line."""
    return f"""
    SELECT name_complex AS country, {_FLOW_COLUMNS} FROM {trade_relation}
    WHERE {COUNTRY_LINE} AND name_complex != 'Різне' WINDOW {_series_window_sql("name_complex")}
    """


def product_flows_sql(trade_relation: str) -> str:
    """Return SQL for monthly flows per product line."""
    return f"""
    SELECT group_label, {normalize_label_sql("line.product_name")} AS product_name, {product_code_sql("line.product_name")} AS product_id,
           {_FLOW_COLUMNS}
    FROM {trade_relation} AS line WHERE {PRODUCT_LINE} WINDOW {_series_window_sql("group_label, line.product_name")}
    """


def monthly_rates_sql(fx_relation: str) -> str:
    """Return SQL for monthly median rates and their change ratios."""
    return f"""
    SELECT currency_code, currency_name, month_date, strftime(month_date, '%Y-%m-%d') AS mon_01date,
           strftime(month_date, '%Y-%m') AS period, median(rate) FILTER (isfinite(rate)) AS median_rate_to_uah,
           median_rate_to_uah / nullif(lag(median_rate_to_uah) OVER months, 0) AS median_rate_change_ratio
    FROM (SELECT *, date_trunc('month', date)::DATE AS month_date FROM {fx_relation})
    GROUP BY currency_code, currency_name, month_date
    WINDOW months AS (PARTITION BY currency_code ORDER BY month_date, currency_name NULLS FIRST)
    """


def product_hierarchy_sql(dictionary_relation: str) -> str:
    """Return SQL for product subgroups with their group names."""
    return f"""
    SELECT DISTINCT {normalize_label_sql("name_complex")} AS subgroup, trim(name_complex_eng, ' ') AS subgroup_eng,
           {product_code_sql("name_complex")} AS product_id, dense_rank() OVER (ORDER BY group_name, year) AS id_group,
           year, group_name
    FROM {dictionary_relation} WHERE group_name IS NOT NULL AND name_complex_eng IS NOT NULL
    """


_COUNTRY_LOOKUP = """
SELECT country_alias.name_for_stg AS spelling, country.name_en, country_id
FROM country_alias LEFT JOIN country USING (country_id)
"""


def product_mart_sql(trade_relation: str, dictionary_relation: str) -> str:
    """Return SQL for the product mart."""
    return f"""
    SELECT group_label, product_name, subgroup_eng, product_id, group_name, id_group,
           flows.* EXCLUDE (group_label, product_name, product_id), name_en, country_id
    FROM ({product_flows_sql(trade_relation)}) AS flows
    LEFT JOIN ({product_hierarchy_sql(dictionary_relation)}) USING (product_id, year)
    LEFT JOIN ({_COUNTRY_LOOKUP}) ON spelling = group_label
    WHERE {trim_sql("group_label")} NOT IN {EXCLUDED_LABELS_SQL}
    """


def summary_mart_sql(trade_relation: str, fx_relation: str) -> str:
    """Return SQL for the summary mart."""
    return f"""
    SELECT flows.* EXCLUDE (export_value_th_dol_usa_runtotal, import_value_th_dol_usa_runtotal),
           name_en, country_id, median_rate_to_uah, median_rate_change_ratio
    FROM ({country_flows(trade_relation)}) AS flows
    LEFT JOIN ({_COUNTRY_LOOKUP}) ON spelling = flows.country
    LEFT JOIN ({monthly_rates_sql(fx_relation)}) ON currency_code = 'USD' AND month_date = flows.date
    WHERE {trim_sql("flows.country")} NOT IN {EXCLUDED_LABELS_SQL}
    """


TRADE_COUNTRY_MONTHLY = country_flows("trade_raw")
TRADE_PRODUCT_MONTHLY = product_flows_sql("trade_raw")
FX_MONTHLY_MEDIAN = monthly_rates_sql("fx_daily")
PRODUCT_HIERARCHY = product_hierarchy_sql("product_dict_raw")
PRODUCT_GROUPS = (
    f"SELECT DISTINCT group_name, year, id_group FROM ({PRODUCT_HIERARCHY})"
)
PRODUCT_SUBGROUPS = f"SELECT * EXCLUDE (group_name) FROM ({PRODUCT_HIERARCHY})"
MART_PRODUCT_LOCATION = product_mart_sql("trade_raw", "product_dict_raw")
MART_TRADE_SUMMARY = summary_mart_sql("trade_raw", "fx_daily")

PRODUCT_FLOWS_BY_CODE = f"""
WITH latest AS (
    SELECT * FROM trade_raw WHERE {PRODUCT_LINE} AND {trim_sql("group_label")} NOT IN {EXCLUDED_LABELS_SQL}
    QUALIFY row_number() OVER (PARTITION BY group_label, product_name, period ORDER BY {LATEST_FIRST}) = 1
), totals AS (
    SELECT group_label AS country, {product_code_sql("product_name")} AS product_id, year, period,
           {total("export_value_th_dol_usa")} AS export_runtotal, {total("import_value_th_dol_usa")} AS import_runtotal
    FROM latest GROUP BY ALL
)
SELECT *, export_runtotal - lag(export_runtotal, 1, 0) OVER months AS exports,
       import_runtotal - lag(import_runtotal, 1, 0) OVER months AS imports
FROM totals WINDOW months AS (PARTITION BY country, product_id, year ORDER BY period)
"""

TRADE_SUMMARY_SORTED_EXPORT = f"""
SELECT row_number() OVER (ORDER BY country, date, export_value_month, import_value_month, country_id) AS position,
       country, date, export_value_month, import_value_month, country_id
FROM ({MART_TRADE_SUMMARY})
"""

FX_MONTHLY_UPSERT = monthly_rates_sql(f"({LOAD_FX_DAILY})")

DICTIONARY_APPEND_NEW_YEARS = f"""
WITH known AS ({PRODUCT_HIERARCHY}),
arrived AS (SELECT * FROM ({LOAD_PRODUCT_DICTIONARY}) WHERE year NOT IN (SELECT year FROM known))
SELECT * FROM known
UNION ALL
SELECT * REPLACE (id_group + (SELECT coalesce(max(id_group), 0) FROM known) AS id_group) FROM ({product_hierarchy_sql("arrived")})
"""

MART_PRODUCT_LOCATION_UPSERT = f"""
WITH batch AS (SELECT * FROM ({product_mart_sql(f"({LOAD_TRADE_REPORTS})", "product_dict_raw")}) WHERE year = 2025)
SELECT * FROM ({MART_PRODUCT_LOCATION}) ANTI JOIN batch USING (product_id, group_label, year, period)
UNION ALL BY NAME SELECT * FROM batch
"""
