"""DuckDB reference SQL that defines the expected results of the dashboard queries."""

from tradeloom.functions.expected_sql import (
    EXCLUDED_LABELS_SQL,
    pearson_sql,
    total,
    trim_sql,
)
from tradeloom.ingest.expected_sql import (
    INFLATION_OF_ALL_YEARS,
    LOAD_POLICY_RATE_DAILY,
    POLICY_RATE_CHANGES,
)
from tradeloom.models.expected_sql import (
    MART_PRODUCT_LOCATION,
    PRODUCT_FLOWS_BY_CODE,
    TRADE_COUNTRY_MONTHLY,
    TRADE_PRODUCT_MONTHLY,
)

# Countries

COUNTRY_MONTHLY_BALANCE = f"""
SELECT country, date, {total("export_value_month")} AS exports, {total("import_value_month")} AS imports,
       exports - imports AS balance, CASE WHEN imports > 0 THEN exports::DOUBLE / imports::DOUBLE END AS cover_ratio
FROM ({TRADE_COUNTRY_MONTHLY}) WHERE {trim_sql("country")} NOT IN {EXCLUDED_LABELS_SQL} GROUP BY country, date
"""

COUNTRY_TRADE_MAP = f"""
WITH located AS (
    SELECT *, (SELECT min(country_id) FROM country_alias WHERE name_for_stg = months.country) AS country_id
    FROM ({COUNTRY_MONTHLY_BALANCE}) AS months
), yearly AS (
    SELECT year(date)::INT AS year, country_id, sum(exports) AS exports, sum(imports) AS imports
    FROM located GROUP BY ALL
)
SELECT year, country_id, alpha2, alpha3, name_en, exports, imports,
       (exports + imports)::DOUBLE / nullif(sum(exports + imports) OVER (PARTITION BY year), 0) AS turnover_share,
       CASE WHEN country_id IS NOT NULL
            THEN rank() OVER (PARTITION BY year, country_id IS NULL ORDER BY exports + imports DESC)
       END AS turnover_rank
FROM yearly LEFT JOIN country USING (country_id)
"""

TRADE_GROWTH_TRENDS = f"""
WITH months AS ({COUNTRY_MONTHLY_BALANCE})
SELECT now.country, now.date, sum(now.exports) OVER twelve AS exports_12m, sum(now.imports) OVER twelve AS imports_12m,
       (count(*) OVER twelve)::INT AS months_present,
       CASE WHEN earlier.exports > 0 THEN now.exports::DOUBLE / earlier.exports END AS export_yoy,
       CASE WHEN earlier.imports > 0 THEN now.imports::DOUBLE / earlier.imports END AS import_yoy
FROM months AS now
LEFT JOIN months AS earlier ON earlier.country = now.country AND earlier.date + INTERVAL 12 MONTH = now.date
WINDOW twelve AS (PARTITION BY now.country ORDER BY now.date RANGE INTERVAL 11 MONTH PRECEDING)
"""

_UNPIVOT_DIRECTIONS = (
    "unnest(['export', 'import']) AS direction, unnest([exports, imports]) AS value"
)

TRADE_MONTH_CROSSTAB = f"""
SELECT country, year(date)::INT AS year, direction,
       {", ".join(f"max(value) FILTER (month(date) = {month}) AS m{month:02}" for month in range(1, 13))},
       sum(value) AS whole_year
FROM (SELECT country, date, {_UNPIVOT_DIRECTIONS} FROM ({COUNTRY_MONTHLY_BALANCE})) GROUP BY ALL
"""

# Products

YEARLY_FLOWS = f"""
SELECT year, country, product_id, sum(exports) AS exports, sum(imports) AS imports
FROM ({PRODUCT_FLOWS_BY_CODE}) GROUP BY ALL
"""

_PRODUCT_MONTHS = f"""
SELECT product_id, period, (period || '-01')::DATE AS date, sum(exports) AS exports, sum(imports) AS imports
FROM ({PRODUCT_FLOWS_BY_CODE}) GROUP BY ALL
"""

TOP_COUNTRIES_PER_PRODUCT = f"""
SELECT year, product_id, direction, (row_number() OVER (market ORDER BY value DESC, country))::INT AS rank,
       country, value, value::DOUBLE / sum(value) OVER market AS share
FROM (SELECT *, {_UNPIVOT_DIRECTIONS} FROM ({YEARLY_FLOWS})) WHERE value > 0
WINDOW market AS (PARTITION BY year, product_id, direction) QUALIFY rank <= 10
"""

PRODUCT_LINE_PARETO = f"""
WITH lines AS (
    SELECT group_label, year, product_name, sum(export_value_month) AS exports FROM ({TRADE_PRODUCT_MONTHLY})
    WHERE {trim_sql("group_label")} NOT IN {EXCLUDED_LABELS_SQL} GROUP BY ALL HAVING exports > 0
)
SELECT *, row_number() OVER ranked AS rank,
       (sum(exports) OVER ranked)::DOUBLE / sum(exports) OVER whole AS cumulative_share,
       5 * (sum(exports) OVER ranked - exports) < 4 * sum(exports) OVER whole AS is_core
FROM lines
WINDOW whole AS (PARTITION BY group_label, year),
       ranked AS (PARTITION BY group_label, year ORDER BY exports DESC, product_name)
"""

PRODUCT_HIERARCHY_TOTALS = f"""
SELECT (3 - grouping(year) - grouping(group_name) - grouping(product_id))::INT AS level, year, group_name, product_id,
       {total("export_value_month")} AS exports, {total("import_value_month")} AS imports,
       count(*) AS row_count, count(DISTINCT country_id) AS countries
FROM ({MART_PRODUCT_LOCATION}) GROUP BY ROLLUP (year, group_name, product_id)
"""

EXPORT_CONCENTRATION = f"""
WITH shares AS (
    SELECT *, exports::DOUBLE / sum(exports) OVER (PARTITION BY year, product_id) AS share
    FROM ({YEARLY_FLOWS}) WHERE exports > 0
), products AS (
    SELECT year, product_id, count(*) AS markets, sum(exports) AS exports, max(share) AS top_share,
           sum(share * share) AS concentration, list(country) AS buyers
    FROM shares GROUP BY ALL
)
SELECT now.* EXCLUDE (buyers),
       CASE WHEN earlier.markets > 0 THEN now.markets - len(list_intersect(now.buyers, earlier.buyers)) END AS gained,
       earlier.markets - len(list_intersect(now.buyers, earlier.buyers)) AS lost
FROM products AS now
LEFT JOIN products AS earlier ON earlier.product_id = now.product_id AND earlier.year = now.year - 1
"""

SEASONAL_ADJUST_FLOWS = f"""
WITH months AS ({_PRODUCT_MONTHS}),
trends AS (
    SELECT own.product_id, own.period, own.exports,
           CASE WHEN count(*) = 13
                THEN sum(near.exports * if(abs(date_diff('month', own.date, near.date)) = 6, 1, 2))::DOUBLE / 24
           END AS trend
    FROM months AS own
    JOIN months AS near ON near.product_id = own.product_id AND abs(date_diff('month', own.date, near.date)) <= 6
    GROUP BY 1, 2, 3
)
SELECT *, avg(CASE WHEN exports > 0 AND trend > 0 THEN exports / trend END) OVER (PARTITION BY product_id, period[6:])
           AS seasonal_factor,
       exports / seasonal_factor AS adjusted_exports
FROM trends
"""


def _scaling_step_sql(step: int, dimension: str) -> str:
    window_sql = f"OVER (PARTITION BY year, {dimension})"
    scaled_sql = f"estimate * sum(actual) {window_sql} / sum(estimate) {window_sql}"
    return f"step_{step} AS (SELECT * REPLACE ({scaled_sql} AS estimate) FROM step_{step - 1})"


TRADE_MATRIX_BALANCING = f"""
WITH positive AS (SELECT * FROM ({YEARLY_FLOWS}) WHERE exports > 0),
step_0 AS (
    SELECT now.year, country, product_id, now.exports AS actual, earlier.exports::DOUBLE AS estimate
    FROM positive AS now JOIN positive AS earlier USING (country, product_id) WHERE earlier.year = now.year - 1
),
{", ".join(_scaling_step_sql(step, dimension) for step, dimension in enumerate(["country", "product_id"] * 10, start=1))}
SELECT * FROM step_20
"""

TRADE_NETWORK_RANK = f"""
WITH RECURSIVE links AS (
    SELECT 'country' || country AS a, 'product' || product_id AS b, sum(exports + imports)::DOUBLE AS weight
    FROM ({PRODUCT_FLOWS_BY_CODE}) GROUP BY ALL HAVING weight > 0
), edges AS (
    SELECT a, b, weight / sum(weight) OVER (PARTITION BY a) AS share, 1 / count(DISTINCT a) OVER () AS initial
    FROM (SELECT * FROM links UNION ALL SELECT b, a, weight FROM links)
), scores(step, id, degree, score) AS (
    SELECT DISTINCT 0, a, 0::BIGINT, initial FROM edges
    UNION ALL
    SELECT step + 1, b, count(*), 0.15 * initial + 0.85 * sum(score * share)
    FROM scores JOIN edges ON a = id WHERE step < 20 GROUP BY step, b, initial
)
SELECT id[:7] AS node_kind, id[8:] AS node, degree, score FROM scores WHERE step = 20
"""

# Exchange rates

_IS_VALID_RATE = "currency_code IS NOT NULL AND isfinite(rate) AND rate > 0"
_QUOTES = f"SELECT currency_code, date, avg(rate) AS rate FROM fx_daily WHERE {_IS_VALID_RATE} GROUP BY ALL"

BENCHMARK_RATES = f"""
SELECT date_trunc('month', date)::DATE AS date, median(rate) FILTER (currency_code = 'USD') AS usd_rate,
       median(rate) FILTER (currency_code = 'EUR') AS eur_rate
FROM fx_daily WHERE {_IS_VALID_RATE} GROUP BY 1
"""

FX_CALENDAR_ASOF = f"""
WITH quotes AS ({_QUOTES}),
days AS (
    SELECT currency_code, min(date) + unnest(range(max(date) - min(date) + 1))::INT AS date FROM quotes GROUP BY 1
)
SELECT days.*, rate, quotes.date AS quote_date, (days.date - quotes.date)::INT AS age_days
FROM days ASOF JOIN quotes ON days.currency_code = quotes.currency_code AND days.date >= quotes.date
"""

FX_CROSS_RATES = f"""
WITH quotes AS ({_QUOTES})
SELECT quotes.*, quotes.rate / usd.rate AS in_usd, quotes.rate / eur.rate AS in_eur
FROM quotes
ASOF LEFT JOIN (SELECT * FROM quotes WHERE currency_code = 'USD') AS usd ON quotes.date >= usd.date
ASOF LEFT JOIN (SELECT * FROM quotes WHERE currency_code = 'EUR') AS eur ON quotes.date >= eur.date
"""

FX_RATE_SPIKES = f"""
SELECT *, median(rate) OVER nearby AS local_median, count(*) OVER nearby AS neighbours, rate / local_median AS ratio
FROM ({_QUOTES})
WINDOW nearby AS (
    PARTITION BY currency_code ORDER BY date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 7 DAY FOLLOWING
)
QUALIFY neighbours >= 3 AND (rate > 2 * local_median OR rate < local_median / 2)
"""

FX_MONTHLY_VOLATILITY = f"""
SELECT currency_code, date_trunc('month', date)::DATE AS month_date, count(*) AS quotes,
       arg_min(rate, date) AS open_rate, arg_max(rate, date) AS close_rate, min(rate) AS low_rate,
       max(rate) AS high_rate, stddev_samp(log_return) AS volatility
FROM (SELECT *, ln(rate / lag(rate) OVER (PARTITION BY currency_code ORDER BY date)) AS log_return FROM ({_QUOTES}))
GROUP BY ALL
"""

FX_SMOOTHED_TREND = f"""
SELECT *, list_reduce(
    list(rate) OVER (PARTITION BY currency_code ORDER BY date),
    lambda trend, quote: 0.2 * least(greatest(quote, 0.9 * trend), 1.1 * trend) + 0.8 * trend
) AS smoothed
FROM ({_QUOTES})
"""

# Macro indicators

INFLATION_CHAINED_INDEX = f"""
SELECT *, 100 * product(inflation / 100) OVER (PARTITION BY area ORDER BY date) AS price_index,
       CASE WHEN count(*) OVER twelve = 12 THEN 100 * product(inflation / 100) OVER twelve END AS annual_index
FROM (SELECT area, date, avg(inflation) AS inflation FROM ({INFLATION_OF_ALL_YEARS}) WHERE inflation > 0 GROUP BY ALL)
WINDOW twelve AS (PARTITION BY area ORDER BY date RANGE INTERVAL 11 MONTH PRECEDING)
"""

REAL_POLICY_RATE = f"""
SELECT months.*, annual_index, 100 * ((100 + mean_rate_pct) / annual_index - 1) AS real_rate_pct
FROM (
    SELECT area, date_trunc('month', daily.date)::DATE AS date, count(*)::INT AS days, avg(rate_pct) AS mean_rate_pct,
           arg_max(rate_pct, daily.date) AS closing_rate_pct
    FROM ({LOAD_POLICY_RATE_DAILY}) AS daily GROUP BY 1, 2
) AS months
LEFT JOIN ({INFLATION_CHAINED_INDEX}) USING (area, date)
"""

_NATIONAL_PRICE_INDEX = (
    f"SELECT * FROM ({INFLATION_CHAINED_INDEX}) WHERE area = 'national'"
)

MACRO_PANEL = f"""
WITH trade AS (
    SELECT date, sum(exports) AS exports, sum(imports) AS imports FROM ({COUNTRY_MONTHLY_BALANCE}) GROUP BY 1
),
home_changes AS MATERIALIZED (SELECT * FROM ({POLICY_RATE_CHANGES}) WHERE area = 'national')
SELECT trade.*, usd_rate, eur_rate, inflation, rate_pct AS policy_rate
FROM trade
LEFT JOIN ({BENCHMARK_RATES}) USING (date)
LEFT JOIN ({_NATIONAL_PRICE_INDEX}) USING (date)
ASOF LEFT JOIN home_changes ON last_day(trade.date) >= start_date
"""

INDICATOR_CORRELATION = f"""
WITH series AS (
    SELECT date, unnest(['eur_rate', 'exports', 'imports', 'inflation', 'policy_rate', 'usd_rate']) AS indicator,
           unnest([eur_rate, exports::DOUBLE, imports::DOUBLE, inflation, policy_rate, usd_rate]) AS value
    FROM (SELECT * FROM ({MACRO_PANEL}) UNION ALL BY NAME SELECT DATE 'infinity' AS date)
)
SELECT a.indicator AS indicator_a, b.indicator AS indicator_b, count(a.value + b.value) AS months,
       {pearson_sql("a.value", "b.value", 2)} AS correlation
FROM series AS a JOIN series AS b ON a.date = b.date AND a.indicator < b.indicator GROUP BY 1, 2
"""

TRADE_IN_LOCAL_CURRENCY = f"""
WITH prices AS ({_NATIONAL_PRICE_INDEX}),
deflators AS (
    SELECT date, (SELECT price_index FROM prices WHERE date = '2025-01-01') / price_index AS deflator FROM prices
)
SELECT country, date, exports * usd_rate AS exports_local, imports * usd_rate AS imports_local,
       exports_local / eur_rate AS exports_eur, imports_local / eur_rate AS imports_eur,
       exports_local * deflator AS exports_real, imports_local * deflator AS imports_real
FROM ({COUNTRY_MONTHLY_BALANCE}) LEFT JOIN ({BENCHMARK_RATES}) USING (date) LEFT JOIN deflators USING (date)
"""

PRODUCT_FX_LAG_CORRELATION = f"""
SELECT product_id, lag_months, count(usd_rate) AS months,
       {pearson_sql("exports", "usd_rate", 3)} AS export_correlation,
       {pearson_sql("imports", "usd_rate", 3)} AS import_correlation
FROM (SELECT *, unnest(range(7))::INT AS lag_months FROM ({_PRODUCT_MONTHS})) AS trade
LEFT JOIN ({BENCHMARK_RATES}) AS dollar ON dollar.date = (trade.date - to_months(lag_months))::DATE
GROUP BY 1, 2
"""

# Monitoring

ETL_HEALTH_DAILY = """
SELECT source_name, etl_date, count(*) AS runs, count(*) FILTER (upper(status) = 'ERROR') AS failures,
       count(*) FILTER (upper(status) = 'WARNING') AS warnings,
       count(*) FILTER (upper(status) = 'SUCCESS' AND records_loaded = 0) AS empty_loads,
       coalesce(sum(records_loaded), 0)::BIGINT AS records_loaded,
       avg(runtime_seconds) FILTER (isfinite(runtime_seconds)) AS mean_runtime,
       max(runtime_seconds) FILTER (isfinite(runtime_seconds)) AS max_runtime
FROM etl_log GROUP BY 1, 2
"""

ETL_FAILURE_STREAKS = """
WITH runs AS (
    SELECT source_name, executed_at, bool_or(upper(status) = 'ERROR') AS failed
    FROM etl_log WHERE upper(status) IN ('ERROR', 'SUCCESS') GROUP BY ALL
), numbered AS (
    SELECT *, count(*) FILTER (NOT failed) OVER history AS streak, lead(executed_at) OVER history AS next_run
    FROM runs WINDOW history AS (PARTITION BY source_name ORDER BY executed_at)
)
SELECT source_name, min(executed_at) AS first_failed_at, max(executed_at) AS last_failed_at, count(*) AS failed_runs,
       arg_max_null(next_run, executed_at) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(first_failed_at)) / 1e6 AS outage_seconds
FROM numbered WHERE failed GROUP BY source_name, streak
"""

ETL_SOURCE_FRESHNESS = """
WITH good AS (
    SELECT source_name, etl_date, etl_date - lag(etl_date) OVER (PARTITION BY source_name ORDER BY etl_date) AS gap
    FROM etl_log WHERE upper(status) = 'SUCCESS' AND records_loaded > 0 GROUP BY source_name, etl_date
), latest AS (
    SELECT source_name, first(upper(status) ORDER BY executed_at DESC, upper(status)) AS last_status
    FROM etl_log GROUP BY 1
)
SELECT source_name, count(etl_date) AS good_days, max(etl_date) AS last_good_date,
       ((SELECT max(etl_date) FROM etl_log) - max(good.etl_date))::INT AS stale_days,
       max(gap)::INT AS longest_gap_days, last_status
FROM latest LEFT JOIN good USING (source_name) GROUP BY source_name, last_status
"""

ETL_RUN_ANOMALIES = """
SELECT source_name, executed_at, runtime_seconds, records_loaded,
       median(runtime_seconds) FILTER (isfinite(runtime_seconds)) OVER (PARTITION BY source_name) AS median_runtime,
       median(records_loaded::DOUBLE) OVER (PARTITION BY source_name) AS median_records,
       coalesce(isfinite(runtime_seconds) AND runtime_seconds > 4 * median_runtime, false) AS is_slow,
       coalesce(records_loaded < median_records / 2, false) AS is_thin
FROM etl_log WHERE upper(status) = 'SUCCESS' QUALIFY is_slow OR is_thin
"""
