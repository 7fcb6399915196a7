"""DuckDB SQL defining the expected results of the data quality checks and reconciliations."""

from tradeloom.functions.expected_sql import (
    EXCLUDED_LABELS_SQL,
    normalize_label_sql,
    total,
    trim_sql,
)
from tradeloom.ingest.expected_sql import LOAD_TRADE_REPORTS
from tradeloom.models import expected_sql as models
from tradeloom.models.expected_sql import COUNTRY_LINE, PRODUCT_LINE, SERIES_ORDER
from tradeloom.quality.checks import NOT_NULL, RELATIONSHIPS, UNIQUE
from tradeloom.sources.expected_sql import SCAN_WORKBOOK_LINKS

_WITH_MODELS = f"""
WITH trade_country_monthly AS ({models.TRADE_COUNTRY_MONTHLY}),
trade_product_monthly AS ({models.TRADE_PRODUCT_MONTHLY}),
fx_monthly_median AS ({models.FX_MONTHLY_MEDIAN}),
product_groups AS ({models.PRODUCT_GROUPS}),
product_subgroups AS ({models.PRODUCT_SUBGROUPS}),
mart_product_location AS ({models.MART_PRODUCT_LOCATION}),
mart_trade_summary AS ({models.MART_TRADE_SUMMARY})
"""

CHECK_NOT_NULL = _WITH_MODELS + " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, 'not_null' AS check_name,
               count(*) - count(tested.{column}) AS failures FROM {table.name} AS tested"""
    for table, columns in NOT_NULL.items()
    for column in columns
)

CHECK_UNIQUE_KEYS = _WITH_MODELS + " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{",".join(key)}' AS column_name, 'unique' AS check_name,
               count(*) AS failures, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows
        FROM (SELECT count(*) AS copies FROM {table.name} WHERE COLUMNS({list(key)}) IS NOT NULL
              GROUP BY {", ".join(key)} HAVING copies > 1)"""
    for table, key in UNIQUE
)

CHECK_RELATIONSHIPS = _WITH_MODELS + " UNION ALL ".join(
    f"""SELECT '{child.name}' AS table_name, '{column}' AS column_name, 'relationships' AS check_name,
               count(child.{column}) AS failures
        FROM {child.name} AS child ANTI JOIN {parent.name} AS parent ON child.{column} = parent.{parent_column}"""
    for child, column, parent, parent_column in RELATIONSHIPS
)

RECONCILE_MART_TOTALS = f"""{_WITH_MODELS}, lines(mart, period, label, staged, country_id, exports, imports) AS (
    SELECT 'mart_trade_summary', period, country, true, NULL, export_value_month, import_value_month
    FROM trade_country_monthly
    UNION ALL SELECT 'mart_trade_summary', period, country, false, country_id, export_value_month, import_value_month
    FROM mart_trade_summary
    UNION ALL SELECT 'mart_product_location', period, group_label, true, NULL, export_value_month, import_value_month
    FROM trade_product_monthly
    UNION ALL SELECT 'mart_product_location', period, NULL, false, country_id, export_value_month, import_value_month
    FROM mart_product_location
), totals AS (
    SELECT mart, period, flow, {total("if(staged, value, 0)")} AS staged_total,
           {total(f"if(staged AND {trim_sql('label')} IN {EXCLUDED_LABELS_SQL}, value, 0)")} AS excluded,
           {total("if(staged, 0, value)")} AS mart_total,
           {total("if(NOT staged AND country_id IS NULL, value, 0)")} AS unmapped
    FROM lines UNPIVOT INCLUDE NULLS (value FOR flow IN (exports, imports)) GROUP BY ALL
)
SELECT mart, period, flow, staged_total, excluded, mart_total - staged_total + excluded AS multiplied,
       mart_total, unmapped
FROM totals
"""

_LINKED_FILES = f"""
SELECT file_name, count(*) AS link_count, count(DISTINCT page_id) AS page_count,
       (SELECT count(DISTINCT file_idx) FROM trade_sheet_rows WHERE source_file = file_name)
       + (SELECT count(DISTINCT file_idx) FROM dict_sheet_rows WHERE source_file = file_name)
       + (SELECT count(DISTINCT file_idx) FROM workbooks WHERE source_file = file_name) AS deliveries
FROM ({SCAN_WORKBOOK_LINKS}) GROUP BY file_name
"""

LINK_LANDING_STATUS = f"""
SELECT *, CASE deliveries WHEN 0 THEN 'missing' WHEN 1 THEN 'landed' ELSE 'repeated' END AS state
FROM ({_LINKED_FILES})
"""


def _line_values_sql(table: str, prefix: str) -> str:
    return f"""
    SELECT {{period: period, group_label: group_label, name_complex: name_complex}} AS line,
           max(export_value_th_dol_usa) AS {prefix}_export, max(import_value_th_dol_usa) AS {prefix}_import
    FROM {table} WHERE period IN (SELECT period FROM trade_raw INTERSECT SELECT period FROM reissued) GROUP BY ALL
    """


REPORT_REVISIONS = f"""
WITH reissued AS ({LOAD_TRADE_REPORTS})
SELECT unnest(line),
       CASE WHEN old_export IS NULL THEN 'added' WHEN new_export IS NULL THEN 'removed' ELSE 'revised' END AS change,
       old_export, new_export, old_import, new_import
FROM ({_line_values_sql("trade_raw", "old")}) FULL JOIN ({_line_values_sql("reissued", "new")}) USING (line)
WHERE old_export IS DISTINCT FROM new_export OR old_import IS DISTINCT FROM new_import
"""

_COUNTRY_LABEL = f"CASE WHEN {COUNTRY_LINE} THEN name_complex WHEN {PRODUCT_LINE} THEN group_label END"

RECONCILE_COUNTRY_PRODUCTS = f"""
SELECT source_file, country,
       sum(export_value_th_dol_usa) FILTER ({COUNTRY_LINE}) AS reported_export,
       sum(export_value_th_dol_usa) FILTER ({PRODUCT_LINE}) AS product_export,
       coalesce(reported_export, 0) - coalesce(product_export, 0) AS export_gap,
       sum(import_value_th_dol_usa) FILTER ({COUNTRY_LINE}) AS reported_import,
       sum(import_value_th_dol_usa) FILTER ({PRODUCT_LINE}) AS product_import,
       coalesce(reported_import, 0) - coalesce(product_import, 0) AS import_gap,
       count(product_name) AS product_rows
FROM (SELECT DISTINCT *, {trim_sql(_COUNTRY_LABEL)} AS country FROM trade_raw)
WHERE country NOT IN ('ВСЬОГО:', 'Різне') GROUP BY source_file, country
"""

RECONCILE_FILE_TOTALS = f"""
SELECT source_file,
       sum(export_value_th_dol_usa) FILTER (is_total) AS reported_export,
       sum(export_value_th_dol_usa) FILTER (NOT is_total) AS country_export,
       coalesce(reported_export, 0) - coalesce(country_export, 0) AS export_gap,
       sum(import_value_th_dol_usa) FILTER (is_total) AS reported_import,
       sum(import_value_th_dol_usa) FILTER (NOT is_total) AS country_import,
       coalesce(reported_import, 0) - coalesce(country_import, 0) AS import_gap,
       count(*) FILTER (NOT is_total) AS country_rows
FROM (SELECT DISTINCT *, {trim_sql("name_complex")} = 'ВСЬОГО:' AS is_total FROM trade_raw WHERE {COUNTRY_LINE})
WHERE name_complex IS NOT NULL GROUP BY source_file
"""

RESPELLED_PRODUCT_LINES = f"""
WITH lines AS (
    SELECT group_label, {normalize_label_sql("trade_raw.product_name")} AS product_name, year,
           count(DISTINCT trade_raw.product_name) AS spellings,
           last(export_value_th_dol_usa ORDER BY {SERIES_ORDER}) AS export_runtotal
    FROM trade_raw WHERE {PRODUCT_LINE} GROUP BY 1, 2, 3 HAVING spellings > 1
)
SELECT lines.*, sum(export_value_month) - export_runtotal AS overstated_exports
FROM lines JOIN ({models.TRADE_PRODUCT_MONTHLY}) USING (group_label, product_name, year) GROUP BY 1, 2, 3, 4, 5
"""

RECONCILE_PUBLISHED_GROWTH = f"""
WITH lines AS (
    SELECT group_label, {normalize_label_sql("trade_raw.product_name")} AS product_name, date,
           max(export_value_th_dol_usa) AS export_runtotal,
           max(export_percent_to_period_of_prev_year) FILTER (isfinite(export_percent_to_period_of_prev_year))
               AS published_pct
    FROM trade_raw WHERE {PRODUCT_LINE} GROUP BY 1, 2, 3
)
SELECT lines.*, 100 * lines.export_runtotal::DOUBLE / earlier.export_runtotal::DOUBLE AS computed_pct,
       abs(computed_pct - lines.published_pct) <= 0.051 AS agrees
FROM lines JOIN lines AS earlier USING (group_label, product_name)
WHERE earlier.date + INTERVAL 1 YEAR = lines.date AND earlier.export_runtotal > 0
"""

TRADE_SERIES_FAULTS = f"""
WITH steps AS (
    SELECT *, export_value_th_dol_usa < lag(export_value_th_dol_usa) OVER series AS fell,
           import_value_th_dol_usa IS NULL AND lag(import_value_th_dol_usa) OVER series IS NOT NULL AS lost,
           (period || '-01')::DATE AS first_day
    FROM trade_raw WHERE {PRODUCT_LINE}
    WINDOW series AS (PARTITION BY group_label, product_name, year ORDER BY {SERIES_ORDER})
)
SELECT group_label, product_name, year, count(*) - count(DISTINCT period) AS repeated_rows,
       date_diff('month', min(first_day), max(first_day)) + 1 - count(DISTINCT period) AS missing_months,
       count(*) FILTER (fell) AS export_falls, count(*) FILTER (lost) AS imports_lost
FROM steps GROUP BY ALL HAVING repeated_rows + missing_months + export_falls + imports_lost > 0
"""

COUNTRY_MATCH_NORMALIZED = f"""
WITH labels AS (
    SELECT {_COUNTRY_LABEL} AS label, count(*) AS row_count FROM trade_raw
    WHERE {trim_sql("label")} NOT IN ('', 'ВСЬОГО:', 'Різне') GROUP BY ALL
), matches AS (
    SELECT label, row_count, country_id,
           CASE WHEN name_for_stg = label THEN 1 WHEN country_id IS NOT NULL THEN 2 ELSE 3 END AS kind
    FROM labels LEFT JOIN country_alias ON {normalize_label_sql("label")} = {normalize_label_sql("name_for_stg")}
    QUALIFY kind = min(kind) OVER (PARTITION BY label)
)
SELECT label, row_count, ['exact', 'normalised', 'none'][kind] AS match_kind,
       count(DISTINCT country_id) AS candidates, min(country_id) AS country_id
FROM matches GROUP BY label, row_count, kind
"""

COUNTRY_IDENTITY_CLUSTERS = f"""
WITH RECURSIVE names AS (
    SELECT country_id, nullif({normalize_label_sql("name_for_stg")}, '') AS spelling
    FROM (SELECT country_id, name_for_stg FROM country UNION SELECT country_id, name_for_stg FROM country_alias)
), links AS (
    SELECT DISTINCT a.country_id AS source, b.country_id AS target FROM names AS a JOIN names AS b USING (spelling)
), reach(country_id, member) AS (
    SELECT country_id, country_id FROM names
    UNION SELECT country_id, target FROM reach JOIN links ON member = source
)
SELECT country_id, min(member) AS cluster_id, count(DISTINCT member) AS cluster_size FROM reach GROUP BY ALL
"""

DICTIONARY_YEAR_CHANGES = f"""
WITH codes AS (
    SELECT product_id, year, list_sort(list(DISTINCT subgroup)) AS names, list_sort(list(DISTINCT group_name)) AS homes
    FROM ({models.PRODUCT_HIERARCHY}) WHERE product_id IS NOT NULL GROUP BY ALL
), years AS (
    SELECT year, lag(year) OVER (ORDER BY year) AS previous_year FROM codes GROUP BY year
    QUALIFY previous_year IS NOT NULL
), earlier AS (
    SELECT product_id, years.*, names AS old_names, homes AS old_homes
    FROM codes JOIN years ON codes.year = previous_year
)
SELECT * FROM (
    SELECT product_id, year, unnest([
        CASE WHEN old_names IS NULL THEN 'added' END, CASE WHEN names IS NULL THEN 'removed' END,
        CASE WHEN names != old_names THEN 'renamed' END, CASE WHEN homes != old_homes THEN 'regrouped' END
    ]) AS change, previous_year
    FROM (SELECT * FROM codes JOIN years USING (year)) FULL JOIN earlier USING (product_id, year, previous_year)
) WHERE change IS NOT NULL
"""
