"""Expected job outputs as DuckDB SQL. Audit rows omit runtimes, which are nondeterministic."""

from tradeloom.functions.expected_sql import total
from tradeloom.ingest import expected_sql as ingest
from tradeloom.models import expected_sql as models

RUN_DICTIONARY_INGEST = ingest.DICTIONARY_REPLACE_YEAR

_LOADED_CTES = f"""
new_lines AS ({ingest.TRADE_REPLACE_YEAR}),
new_days AS ({ingest.LOAD_FX_DAILY}),
new_dictionary AS ({ingest.DICTIONARY_REPLACE_YEAR})
"""


def control_totals_sql(summary_sql: str, products_sql: str) -> str:
    """Build the control totals query for the summary and product marts."""
    return f"""
    SELECT mart, country_id, period, count(*) AS row_count, {total("export_value_month")} AS exports,
           {total("import_value_month")} AS imports, count(*) FILTER (unresolved) AS unresolved_rows,
           max(median_rate_to_uah) AS usd_rate
    FROM (
        SELECT 'mart_trade_summary' AS mart, median_rate_to_uah IS NULL AS unresolved, * FROM ({summary_sql})
        UNION ALL BY NAME
        SELECT 'mart_product_location' AS mart, group_name IS NULL AS unresolved, * FROM ({products_sql})
    ) GROUP BY ALL
    """


_NEW_SUMMARY = models.summary_mart_sql("new_lines", "new_days")
_NEW_PRODUCTS = models.product_mart_sql("new_lines", "new_dictionary")

RUN_LANDING_TO_MARTS = f"""
WITH {_LOADED_CTES} SELECT * EXCLUDE (usd_rate) FROM ({control_totals_sql(_NEW_SUMMARY, _NEW_PRODUCTS)})
"""

_UPSERTED_PRODUCTS = f"""
WITH grown_dictionary AS (
    FROM product_dict_raw
    UNION ALL BY NAME FROM new_dictionary WHERE year NOT IN (SELECT year FROM ({models.PRODUCT_GROUPS}))
), batch AS ({models.product_mart_sql("new_lines", "grown_dictionary")})
SELECT * FROM ({models.MART_PRODUCT_LOCATION}) ANTI JOIN batch USING (product_id, group_label, year, period)
UNION ALL BY NAME FROM batch
"""

RUN_MODEL_UPDATE = (
    f"WITH {_LOADED_CTES} {control_totals_sql(_NEW_SUMMARY, _UPSERTED_PRODUCTS)}"
)

PUBLISH_TO_DATABASE = f"""
WITH {_LOADED_CTES}, published(table_name, date, exports, imports, value) AS (
    SELECT 'trade_raw', date, export_value_th_dol_usa, import_value_th_dol_usa, NULL::DOUBLE FROM new_lines
    UNION ALL SELECT 'fx_daily', date, NULL, NULL, rate FROM new_days
    UNION ALL SELECT 'mart_product_location', date, export_value_month, import_value_month, NULL FROM ({_NEW_PRODUCTS})
    UNION ALL SELECT 'mart_trade_summary', date, export_value_month, import_value_month, median_rate_to_uah
              FROM ({_NEW_SUMMARY})
    UNION ALL SELECT 'inflation_monthly', date, NULL, NULL, inflation FROM ({ingest.LOAD_INFLATION_MONTHLY})
    UNION ALL SELECT 'policy_rate_daily', date, NULL, NULL, rate_pct FROM ({ingest.LOAD_POLICY_RATE_DAILY})
)
SELECT table_name, date, count(*) AS row_count, sum(exports) AS exports, sum(imports) AS imports,
       sum(value) FILTER (isfinite(value)) AS value_sum
FROM published GROUP BY ALL
"""


def _row_counts_sql(**step_queries: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS source_name, count(*) AS records_loaded FROM ({sql})"
        for name, sql in step_queries.items()
    )


DAILY_INGEST_COUNTS = _row_counts_sql(
    exchange_rate=ingest.DELIVERED_RATES, trade_data=ingest.LOAD_TRADE_REPORTS
)

INDICATOR_INGEST_COUNTS = _row_counts_sql(
    inflation=ingest.LOAD_INFLATION_MONTHLY, policy_rate=ingest.LOAD_POLICY_RATE_DAILY
)

MODEL_REFRESH_COUNTS = _row_counts_sql(
    dbt_country="FROM country",
    dbt_country_alias="FROM country_alias",
    dbt_trade_country_monthly=models.TRADE_COUNTRY_MONTHLY,
    dbt_trade_product_monthly=models.TRADE_PRODUCT_MONTHLY,
    dbt_fx_monthly_median=models.FX_MONTHLY_MEDIAN,
    dbt_product_groups=models.PRODUCT_GROUPS,
    dbt_product_subgroups=models.PRODUCT_SUBGROUPS,
    dbt_mart_product_location=models.MART_PRODUCT_LOCATION,
    dbt_mart_trade_summary=models.MART_TRADE_SUMMARY,
)
