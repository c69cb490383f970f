"""Reference SQL (DuckDB dialect) for the price price-survey jobs in :mod:`agriprice.plans.series`.

Each constant states what a job returns as plain SQL over the raw tables
registered as views under their table names. The tests run both and compare.
"""

# Plain decimal number and ISO date patterns (same rules as agriprice.functions.parse).
NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATE_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def num(expr: str) -> str:
    """SQL for a text-to-number parse of ``expr``."""
    return (f"(CASE WHEN regexp_full_match(trim({expr}), '{NUMBER_RE}') "
            f"THEN TRY_CAST(trim({expr}) AS DOUBLE) END)")


def iso_date(expr: str) -> str:
    """SQL for a text-to-date parse of ``expr``."""
    return (f"(CASE WHEN regexp_full_match({expr}, '{DATE_RE}') "
            f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END)")


# Typed price-survey rows (tag rows dropped, invalid dates set aside).
TYPED_OBS_CTE = f"""
typed AS (
  SELECT d AS date, admin1 AS state, admin2 AS district, market, commodity, pricetype, price
  FROM (
    SELECT {iso_date('date')} AS d, admin1, admin2, market, commodity, pricetype, {num('price')} AS price
    FROM price_observations WHERE date IS DISTINCT FROM '#date'
  ) WHERE d IS NOT NULL
)"""

# Monthly series per state and commodity with the per-kilogram rule.
MONTHLY_CTE = TYPED_OBS_CTE + """,
monthly AS (
  SELECT state, commodity, CAST(date_trunc('month', date) AS DATE) AS date,
         avg(p) AS avg_price, min(p) AS min_price, max(p) AS max_price,
         stddev_samp(p) AS std_price, count(p) AS price_count, count(*) AS row_count
  FROM (SELECT *, CASE WHEN price < 100 THEN price * 100 ELSE price END AS p FROM typed)
  GROUP BY 1, 2, 3
)"""

FEATURES_CTE = MONTHLY_CTE + """,
feat_all AS (
  SELECT state, commodity, date, CAST(year(date) AS INTEGER) AS year,
         CAST(month(date) AS INTEGER) AS month, CAST(quarter(date) AS INTEGER) AS quarter,
         lag(avg_price, 1) OVER w AS price_lag_1, lag(avg_price, 2) OVER w AS price_lag_2,
         CASE WHEN count(avg_price) OVER w3 = 3 THEN avg(avg_price) OVER w3 END AS price_rolling_3,
         min_price, max_price, std_price, avg_price
  FROM monthly
  WINDOW w AS (PARTITION BY state, commodity ORDER BY date),
         w3 AS (PARTITION BY state, commodity ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
features AS (
  SELECT * FROM feat_all
  WHERE year IS NOT NULL AND month IS NOT NULL AND quarter IS NOT NULL
    AND price_lag_1 IS NOT NULL AND price_lag_2 IS NOT NULL AND price_rolling_3 IS NOT NULL
    AND min_price IS NOT NULL AND max_price IS NOT NULL AND std_price IS NOT NULL
    AND avg_price IS NOT NULL
)"""

GATE_CTE = FEATURES_CTE + """,
gate AS (
  SELECT r.state, r.commodity, r.raw_rows, coalesce(f.feature_rows, 0) AS feature_rows,
         r.raw_rows >= 50 AND coalesce(f.feature_rows, 0) >= 30 AS passes
  FROM (SELECT state, commodity, count(*) AS raw_rows FROM typed GROUP BY 1, 2) r
  LEFT JOIN (SELECT state, commodity, count(*) AS feature_rows FROM features GROUP BY 1, 2) f
    ON r.state = f.state AND r.commodity = f.commodity
)"""

SPLIT_CTE = GATE_CTE + """,
numbered AS (
  SELECT f.*, CAST(row_number() OVER (PARTITION BY f.state, f.commodity ORDER BY f.date) AS INTEGER) AS row_number,
         count(*) OVER (PARTITION BY f.state, f.commodity) AS n
  FROM features f JOIN gate g ON f.state = g.state AND f.commodity = g.commodity AND g.passes
),
split AS (
  SELECT *, CASE WHEN row_number > (4 * n) // 5 THEN 'test'
                 WHEN row_number > (4 * ((4 * n) // 5)) // 5 THEN 'validation'
                 ELSE 'train' END AS split
  FROM numbered
)"""

SERIES_FEATURES_SQL = "WITH " + FEATURES_CTE + "\nSELECT * FROM features"

OBSERVATION_MONTHLY_SERIES_SQL = "WITH " + MONTHLY_CTE + "\nSELECT * FROM monthly"

READ_PRICE_OBSERVATIONS_SQL = "WITH " + TYPED_OBS_CTE + "\nSELECT * FROM typed"

SERIES_HISTORY_GATE_SQL = "WITH " + GATE_CTE + "\nSELECT * FROM gate"

PER_SERIES_SPLIT_SQL = "WITH " + SPLIT_CTE + "\nSELECT state, commodity, date, row_number, split FROM split"

MINMAX_SCALED_SERIES_SQL = "WITH " + MONTHLY_CTE + """,
b AS (
  SELECT state, commodity, date, avg_price,
         min(avg_price) OVER (PARTITION BY state, commodity) AS lo,
         max(avg_price) OVER (PARTITION BY state, commodity) AS hi
  FROM monthly WHERE avg_price IS NOT NULL
),
s AS (SELECT *, CASE WHEN hi = lo THEN 0.0 ELSE (avg_price - lo) / (hi - lo) END AS scaled FROM b)
SELECT state, commodity, date, avg_price, scaled, scaled * (hi - lo) + lo AS restored, lo, hi FROM s"""

LOOKBACK_SEQUENCES_SQL = "WITH " + MONTHLY_CTE + """,
b AS (
  SELECT state, commodity, date, avg_price,
         min(avg_price) OVER (PARTITION BY state, commodity) AS lo,
         max(avg_price) OVER (PARTITION BY state, commodity) AS hi
  FROM monthly WHERE avg_price IS NOT NULL
),
s AS (SELECT *, CASE WHEN hi = lo THEN 0.0 ELSE (avg_price - lo) / (hi - lo) END AS scaled FROM b),
w AS (
  SELECT state, commodity, date, scaled AS label, lo, hi,
         row_number() OVER (PARTITION BY state, commodity ORDER BY date) AS rn,
         list(scaled) OVER (PARTITION BY state, commodity ORDER BY date
                            ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS "window"
  FROM s
)
SELECT state, commodity, date, "window", label, lo, hi FROM w WHERE rn > 12"""

MONTHLY_PRICE_CHANGES_SQL = "WITH " + MONTHLY_CTE + """
SELECT state, commodity, date, avg_price,
       avg_price - lag(avg_price) OVER (PARTITION BY state, commodity ORDER BY date) AS change
FROM monthly"""

PRICE_TRENDS_SQL = "WITH " + MONTHLY_CTE + """
SELECT state, commodity, date, 'avg_price' AS measure, avg_price AS value FROM monthly
UNION ALL SELECT state, commodity, date, 'min_price', min_price FROM monthly
UNION ALL SELECT state, commodity, date, 'max_price', max_price FROM monthly
UNION ALL SELECT state, commodity, date, 'std_price', std_price FROM monthly"""

SERIES_SUMMARY_SQL = "WITH " + MONTHLY_CTE + """
SELECT state, commodity, avg(avg_price) AS mean_price, min(avg_price) AS min_price,
       max(avg_price) AS max_price, avg(std_price) AS volatility, count(*) AS months
FROM monthly GROUP BY 1, 2"""

SERIES_SPAN_SQL = "WITH " + MONTHLY_CTE + """
SELECT state, commodity, count(*) AS records, avg(avg_price) AS avg_price,
       CAST(year(min(date)) AS VARCHAR) || '-' || CAST(year(max(date)) AS VARCHAR) AS date_range
FROM monthly GROUP BY 1, 2"""

PRICE_DISTRIBUTION_SQL = "WITH " + MONTHLY_CTE + """,
v AS (SELECT state, commodity, avg_price AS v FROM monthly WHERE avg_price IS NOT NULL),
q AS (
  SELECT state, commodity, count(*) AS n, quantile_cont(v, 0.25) AS q1,
         quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
  FROM v GROUP BY 1, 2
)
SELECT q.state, q.commodity, q.n, q.q1, q.median, q.q3,
       min(CASE WHEN v.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.v END) AS whisker_low,
       max(CASE WHEN v.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.v END) AS whisker_high,
       count_if(v.v < q.q1 - 1.5 * (q.q3 - q.q1) OR v.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN v ON q.state = v.state AND q.commodity = v.commodity
GROUP BY 1, 2, 3, 4, 5, 6"""

SEASONAL_PROFILE_SQL = "WITH " + FEATURES_CTE + """
SELECT state, commodity, month, avg(avg_price) AS avg_price, count(*) AS rows
FROM features GROUP BY 1, 2, 3"""

MONTH_LABELS_SQL = "WITH " + MONTHLY_CTE + """
SELECT DISTINCT date, strftime(date, '%Y-%m') AS year_month, strftime(date, '%B %Y') AS long_label,
       strftime(date, '%b') AS short_label, CAST(month(date) AS INTEGER) AS month_number
FROM monthly"""

STATE_COMMODITY_CHECK_SQL = "WITH " + TYPED_OBS_CTE + """
SELECT commodity, count(*) AS rows, count(*) >= 100 AS sufficient,
       CAST(row_number() OVER (ORDER BY count(*) DESC, commodity ASC) AS INTEGER) AS rank
FROM typed WHERE state = 'Tamil Nadu' GROUP BY commodity"""

CATALOG_COVERAGE_SQL = "WITH " + TYPED_OBS_CTE + """,
wanted AS (SELECT DISTINCT state, unnest(crops) AS crop FROM state_catalog)
SELECT w.state, w.crop, count(t.state) AS rows
FROM wanted w LEFT JOIN typed t ON t.state = w.state AND t.commodity = w.crop
GROUP BY 1, 2"""

RECENT_CROP_STATS_SQL = "WITH " + MONTHLY_CTE + """,
r AS (
  SELECT commodity AS crop, date, avg_price, min_price, max_price,
         row_number() OVER (PARTITION BY commodity ORDER BY date DESC) AS rk
  FROM monthly
  WHERE state = 'Tamil Nadu' AND commodity IN ('Rice', 'Wheat', 'Potatoes', 'Onions', 'Tomatoes',
        'Lentils (moong)', 'Chickpeas', 'Oil (groundnut)', 'Sugar')
),
a AS (
  SELECT crop, max(CASE WHEN rk = 1 THEN avg_price END) AS lag_1,
         max(CASE WHEN rk = 2 THEN avg_price END) AS l2, max(CASE WHEN rk = 2 THEN 1 ELSE 0 END) AS has2,
         min(min_price) AS mn, max(max_price) AS mx, stddev_samp(avg_price) AS sd
  FROM r WHERE rk <= 12 GROUP BY crop
)
SELECT crop, lag_1, CASE WHEN has2 = 1 THEN l2 ELSE lag_1 END AS lag_2,
       coalesce(mn, 0.8 * lag_1) AS min_price, coalesce(mx, 1.2 * lag_1) AS max_price,
       coalesce(sd, 0.0) AS std_price
FROM a"""

COMMODITY_NAME_FORMS_SQL = """
WITH names AS (
  SELECT commodity AS name FROM price_observations WHERE date IS DISTINCT FROM '#date'
  UNION SELECT unnest(crops) FROM state_catalog
  UNION SELECT crop FROM selling_periods
  UNION SELECT crop_name FROM price_requests
)
SELECT name,
       replace(replace(replace(lower(name), ' ', '_'), '(', ''), ')', '') AS slug,
       trim(split_part(name, '(', 1)) AS base,
       CASE WHEN name IN ('Rice', 'Wheat') THEN 'Food Grain'
            WHEN name IN ('Potatoes', 'Onions', 'Tomatoes') THEN 'Vegetable'
            WHEN contains(name, 'Lentils') OR contains(name, 'Chickpeas') THEN 'Pulse'
            WHEN contains(name, 'Oil') THEN 'Oil'
            ELSE 'Other' END AS category
FROM names WHERE name IS NOT NULL"""

CAUSAL_CTE = MONTHLY_CTE + """,
causal_all AS (
  SELECT state, commodity, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         CAST(quarter(date) AS INTEGER) AS quarter,
         lag(avg_price, 1) OVER w AS price_lag_1, lag(avg_price, 2) OVER w AS price_lag_2,
         (lag(avg_price, 1) OVER w + lag(avg_price, 2) OVER w + lag(avg_price, 3) OVER w) / 3 AS price_rolling_3,
         lag(min_price) OVER w AS min_price, lag(max_price) OVER w AS max_price, lag(std_price) OVER w AS std_price, avg_price
  FROM monthly WINDOW w AS (PARTITION BY state, commodity ORDER BY date)
),
causal AS (
  SELECT * FROM causal_all
  WHERE price_rolling_3 IS NOT NULL AND std_price IS NOT NULL AND avg_price IS NOT NULL
)"""

CAUSAL_SERIES_FEATURES_SQL = "WITH " + CAUSAL_CTE + "\nSELECT * FROM causal"

UNIT_RULE_AUDIT_SQL = "WITH " + TYPED_OBS_CTE + """,
priced AS (
  SELECT *, price < 100 AS low, date_trunc('month', date) AS month,
         bool_or(price < 100) OVER m AND bool_or(price >= 100) OVER m AS mixed
  FROM typed WHERE price IS NOT NULL WINDOW m AS (PARTITION BY state, commodity, date_trunc('month', date))
)
SELECT state, commodity, count(*) FILTER (low) AS converted_rows, count(*) FILTER (NOT low) AS kept_rows,
       count(DISTINCT month) FILTER (mixed) AS mixed_months, CAST(min(month) FILTER (mixed) AS DATE) AS first_mixed,
       CAST(max(month) FILTER (mixed) AS DATE) AS last_mixed,
       avg(price * 100) FILTER (mixed AND low) AS mean_converted, avg(price) FILTER (mixed AND NOT low) AS mean_kept
FROM priced GROUP BY state, commodity
"""

TRAIN_SCALED_SEQUENCES_SQL = "WITH " + MONTHLY_CTE + """,
m AS (SELECT state, commodity, date, avg_price, row_number() OVER (PARTITION BY state, commodity ORDER BY date) AS i,
             count(*) OVER (PARTITION BY state, commodity) - 12 AS n
      FROM monthly WHERE avg_price IS NOT NULL),
b AS (SELECT state, commodity, min(avg_price) AS lo, max(avg_price) AS hi FROM m WHERE i <= 12 + (4 * n) // 5 GROUP BY ALL),
x AS (SELECT *, CASE WHEN hi - lo <= 1e-9 * abs(hi) THEN avg_price - lo ELSE (avg_price - lo) / (hi - lo) END AS scaled
      FROM m JOIN b USING (state, commodity)),
w AS (SELECT *, list(scaled) OVER (PARTITION BY state, commodity ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS past FROM x)
SELECT state, commodity, date, CASE WHEN i <= 12 + (4 * n) // 5 THEN 'train' ELSE 'test' END AS split, past AS "window", scaled AS label, lo, hi
FROM w WHERE i > 12"""
