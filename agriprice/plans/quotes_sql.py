"""Reference SQL (DuckDB dialect) for the quote and profiling jobs in :mod:`agriprice.plans.quotes`."""

from agriprice.plans.series_sql import MONTHLY_CTE, iso_date, num

CLEAN_QUOTES_CTE = f"""
typed_q AS (
  SELECT {iso_date('t')} AS date, state_name, district_name, market_name, commodity_name, variety,
         {num('p_min')} AS p_min, {num('p_max')} AS p_max, {num('p_modal')} AS p_modal, source_file
  FROM market_quotes
),
clean AS (
  SELECT date, state_name, district_name, market_name, commodity_name, variety, p_min, p_max, p_modal
  FROM typed_q WHERE p_modal IS NOT NULL AND date IS NOT NULL
)"""

QUOTE_MONTHLY_CTE = CLEAN_QUOTES_CTE + """,
qmonthly AS (
  SELECT state_name, commodity_name, CAST(date_trunc('month', date) AS DATE) AS date,
         avg(p_modal) AS avg_price, avg(p_min) AS avg_min, avg(p_max) AS avg_max,
         stddev_samp(p_modal) AS std_price, count(*) AS record_count
  FROM clean GROUP BY 1, 2, 3
)"""

MARKET_FEATURES_CTE = QUOTE_MONTHLY_CTE + """,
mf_all AS (
  SELECT state_name, date, CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
         CASE state_name WHEN 'Punjab' THEN 0 WHEN 'Haryana' THEN 1 END AS state_encoded,
         lag(avg_price, 1) OVER w AS price_lag_1, lag(avg_price, 2) OVER w AS price_lag_2,
         avg(avg_price) OVER (PARTITION BY state_name ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
           AS price_rolling_3,
         avg_min, avg_max, std_price, avg_price
  FROM qmonthly WHERE commodity_name = 'Wheat'
  WINDOW w AS (PARTITION BY state_name ORDER BY date)
),
mfeatures AS (
  SELECT * FROM mf_all
  WHERE state_encoded IS NOT NULL AND price_lag_1 IS NOT NULL AND price_lag_2 IS NOT NULL
    AND price_rolling_3 IS NOT NULL AND avg_min IS NOT NULL AND avg_max IS NOT NULL
    AND std_price IS NOT NULL AND avg_price IS NOT NULL
)"""

CLEAN_MARKET_QUOTES_SQL = "WITH " + CLEAN_QUOTES_CTE + "\nSELECT * FROM clean"

QUOTE_CLEANING_AUDIT_SQL = "WITH " + CLEAN_QUOTES_CTE + """
SELECT source_file, count(*) AS rows_before,
       count_if(p_modal IS NOT NULL AND date IS NOT NULL) AS rows_after,
       count(*) - count_if(p_modal IS NOT NULL AND date IS NOT NULL) AS rows_removed,
       100.0 * (count(*) - count_if(p_modal IS NOT NULL AND date IS NOT NULL)) / count(*) AS pct_removed
FROM typed_q GROUP BY source_file"""

MARKET_MONTHLY_SERIES_SQL = "WITH " + QUOTE_MONTHLY_CTE + "\nSELECT * FROM qmonthly"

MARKET_FEATURES_SQL = "WITH " + MARKET_FEATURES_CTE + "\nSELECT * FROM mfeatures"

POOLED_SPLIT_SQL = "WITH " + MARKET_FEATURES_CTE + """,
p AS (SELECT state_name, date, row_number() OVER (ORDER BY state_name, date) AS position,
             count(*) OVER () AS n FROM mfeatures)
SELECT state_name, date, position, CASE WHEN position <= (4 * n) // 5 THEN 'train' ELSE 'test' END AS split
FROM p"""

STATE_MARKET_COUNTS_SQL = "WITH " + CLEAN_QUOTES_CTE + """
SELECT state_name, count(DISTINCT district_name) AS districts, count(DISTINCT market_name) AS markets,
       count(*) AS quotes
FROM clean GROUP BY state_name"""

QUOTE_PREVIEW_SQL = "WITH " + CLEAN_QUOTES_CTE + """
SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST, state_name ASC NULLS FIRST,
         district_name ASC NULLS FIRST, market_name ASC NULLS FIRST, commodity_name ASC NULLS FIRST,
         variety ASC NULLS FIRST, p_modal ASC NULLS FIRST, p_min ASC NULLS FIRST, p_max ASC NULLS FIRST)
         AS INTEGER) AS position,
       date, state_name, district_name, market_name, commodity_name, variety, p_min, p_max, p_modal
FROM clean
ORDER BY position LIMIT 10"""

EXPLORE_RAW_SOURCES_SQL = f"""
SELECT 'market_quotes' AS source, count(*) AS rows, 10 AS columns,
       min({iso_date('t')}) AS date_min, max({iso_date('t')}) AS date_max,
       min({num('p_modal')}) AS price_min, max({num('p_modal')}) AS price_max, avg({num('p_modal')}) AS price_mean
FROM market_quotes
UNION ALL
SELECT 'price_observations', count(*), 12, min({iso_date('date')}), max({iso_date('date')}),
       min({num('price')}), max({num('price')}), avg({num('price')})
FROM price_observations WHERE date IS DISTINCT FROM '#date'
UNION ALL
SELECT 'commodity_months', count(*), 6, NULL, NULL,
       min({num('modal_price')}), max({num('modal_price')}), avg({num('modal_price')})
FROM commodity_months"""


def _missing(c: str) -> str:
    texts = "'', 'NA', 'N/A', '#N/A', 'n/a', 'NaN', 'nan', 'null', 'NULL', 'None', '<NA>'"
    return f"count_if({c} IS NULL OR {c} IN ({texts}))"


def _null_counts(table: str, columns: list[str]) -> str:
    parts = [f"SELECT '{table}' AS source, '{c}' AS column_name, {_missing(c)} AS missing FROM {table}"
             for c in columns]
    return "\nUNION ALL ".join(parts)


RAW_NULL_COUNTS_SQL = "SELECT * FROM (\n" + "\nUNION ALL ".join([
    _null_counts("market_quotes", ["t", "state_name", "district_name", "market_name", "commodity_name",
                                   "variety", "p_min", "p_max", "p_modal", "source_file"]),
    _null_counts("price_observations", ["date", "admin1", "admin2", "market", "category", "commodity",
                                        "unit", "priceflag", "pricetype", "currency", "price", "usdprice"]),
    _null_counts("commodity_months", ["commodity_name", "month", "state_name", "market_name",
                                      "arrivals_tonnes", "modal_price"]),
]) + "\n) WHERE missing > 0"

COMMODITY_LIST_SQL = """
SELECT 'market_quotes' AS source, commodity_name AS commodity, count(*) AS rows FROM market_quotes GROUP BY 2
UNION ALL
SELECT 'price_observations', commodity, count(*) FROM price_observations
WHERE date IS DISTINCT FROM '#date' GROUP BY 2
UNION ALL
SELECT 'commodity_months', commodity_name, count(*) FROM commodity_months GROUP BY 2"""

COMMODITY_TABLE_PROFILE_SQL = f"""
SELECT commodity_name, count(*) AS rows, count(DISTINCT month) AS month_labels,
       count(DISTINCT market_name) AS markets, min({num('modal_price')}) AS price_min,
       max({num('modal_price')}) AS price_max, avg({num('modal_price')}) AS price_mean
FROM commodity_months GROUP BY commodity_name"""

MARKET_PRICE_DISTRIBUTION_SQL = "WITH " + QUOTE_MONTHLY_CTE + """,
v AS (SELECT state_name, commodity_name, avg_price AS v FROM qmonthly WHERE avg_price IS NOT NULL),
q AS (
  SELECT state_name, commodity_name, count(*) AS n, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY 1, 2
)
SELECT q.state_name, q.commodity_name, q.n, q.q1, q.median, q.q3,
       min(CASE WHEN v.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.v END) AS whisker_low,
       max(CASE WHEN v.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END) AS whisker_high,
       count_if(v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON q.state_name = v.state_name AND q.commodity_name = v.commodity_name
GROUP BY 1, 2, 3, 4, 5, 6"""

QUOTE_MONTHLY_CHANGES_SQL = "WITH " + QUOTE_MONTHLY_CTE + """
SELECT state_name, commodity_name, date, avg_price,
       avg_price - lag(avg_price) OVER (PARTITION BY state_name, commodity_name ORDER BY date) AS change
FROM qmonthly"""

COMPARE_PRICE_SOURCES_SQL = "WITH " + MONTHLY_CTE + ", " + QUOTE_MONTHLY_CTE + """,
names(quoted, commodity) AS (
  VALUES ('Wheat', 'Wheat'), ('Onion', 'Onions'), ('Potato', 'Potatoes'), ('Tomato', 'Tomatoes'),
         ('Green Gram (Moong)', 'Lentils (moong)')
),
both_sides AS (
  SELECT s.state, s.commodity, q.avg_price AS q, s.avg_price AS s
  FROM qmonthly q JOIN names n ON n.quoted = q.commodity_name
  JOIN monthly s ON s.state = q.state_name AND s.commodity = n.commodity AND s.date = q.date
  WHERE s.avg_price IS NOT NULL
)
SELECT state, commodity, count(*) AS months, avg(q) AS quote_price, avg(s) AS survey_price,
       CASE WHEN avg(q) <> 0 THEN 100 * (avg(s) - avg(q)) / avg(q) END AS gap_pct,
       CASE WHEN min(q) < max(q) AND min(s) < max(s) THEN corr(q, s) END AS correlation
FROM both_sides GROUP BY state, commodity
"""
