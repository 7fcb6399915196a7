"""Explicit schemas for the landing zone inputs, raw tables, staging tables and marts. Schemas are never inferred."""

import functools

from pyspark.sql.types import StructType

# Trade values are in thousands of USD. Decimals keep differences between running totals exact.
MONEY = "decimal(24,6)"
MONEY_SUM = "decimal(38,6)"

# Landing zone inputs
RATE_PAYLOADS = (
    "payload_id bigint, feed string, run_date date, landed_at timestamp, body string"
)
RUN_RESULTS = "doc_id bigint, run_date date, landed_at timestamp, body string"
SOURCE_PAGES = "page_id bigint, url string, kind string, area string, fetched_at timestamp, html string"
WORKBOOKS = "file_idx bigint, source_file string, content binary"
SHEET_ROWS = "source_file string, file_idx bigint, row_idx int, cells array<string>, error string"
DICT_SHEET_ROWS = f"{SHEET_ROWS}, year int"

# Manually maintained reference tables
COUNTRY = """
    country_id bigint, alpha2 string, alpha3 string, name_short string, name_official string, name_en string,
    name_for_stg string
"""
COUNTRY_ALIAS = "id_cnt bigint, country_id bigint, name_for_stg string, name_en string"

# Raw tables
FX_DAILY = "currency_code string, currency_name string, rate double, date date"
TRADE_RAW = f"""
    name_complex string,
    export_value_th_dol_usa {MONEY},
    export_percent_to_period_of_prev_year double,
    export_percent_of_total_volume double,
    import_value_th_dol_usa {MONEY},
    import_percent_to_period_of_prev_year double,
    import_percent_of_total_volume double,
    source_file string, period string, year int, date date, group_label string, product_name string
"""
PRODUCT_DICT_RAW = "name_complex string, name_complex_eng string, source_file string, year int, group_name string"
INFLATION_MONTHLY = "area string, year int, month_ua string, inflation double, month int, date date, date_s string"
POLICY_RATE_DAILY = "area string, date date, rate_pct double"
ETL_LOG = """
    etl_date date, source_name string, records_loaded bigint, status string, message string, runtime_seconds double,
    executed_at timestamp
"""

# Staging tables and marts
_FLOWS = f"""
    export_value_th_dol_usa_runtotal {MONEY}, import_value_th_dol_usa_runtotal {MONEY},
    year int, period string, date date, export_value_month {MONEY}, import_value_month {MONEY}
"""
TRADE_COUNTRY_MONTHLY = f"country string, {_FLOWS}"
TRADE_PRODUCT_MONTHLY = (
    f"group_label string, product_name string, product_id string, {_FLOWS}"
)
FX_MONTHLY_MEDIAN = """
    currency_code string, currency_name string, month_date date, mon_01date string, period string,
    median_rate_to_uah double, median_rate_change_ratio double
"""
PRODUCT_GROUPS = "group_name string, year int, id_group bigint"
PRODUCT_SUBGROUPS = (
    "subgroup string, subgroup_eng string, product_id string, id_group bigint, year int"
)
MART_PRODUCT_LOCATION = f"""
    group_label string, product_name string, subgroup_eng string, product_id string, group_name string,
    id_group bigint, {_FLOWS}, name_en string, country_id bigint
"""
MART_TRADE_SUMMARY = f"""
    country string, year int, period string, date date, export_value_month {MONEY}, import_value_month {MONEY},
    name_en string, country_id bigint, median_rate_to_uah double, median_rate_change_ratio double
"""

INPUT_TABLES = {
    "rate_payloads": RATE_PAYLOADS,
    "run_results": RUN_RESULTS,
    "source_pages": SOURCE_PAGES,
    "workbooks": WORKBOOKS,
    "trade_sheet_rows": SHEET_ROWS,
    "dict_sheet_rows": DICT_SHEET_ROWS,
    "country": COUNTRY,
    "country_alias": COUNTRY_ALIAS,
    "fx_daily": FX_DAILY,
    "trade_raw": TRADE_RAW,
    "product_dict_raw": PRODUCT_DICT_RAW,
    "etl_log": ETL_LOG,
}


@functools.cache
def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a DDL schema, in order."""
    return tuple(StructType.fromDDL(schema).names)
