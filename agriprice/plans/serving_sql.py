"""Reference SQL of the requests answered as of their arrival, and of the models to train next."""

from agriprice.plans.models_sql import SLUG_SQL
from agriprice.plans.requests_sql import AS_OF_SQL, RESOLVE_CTE, SCORED_CTE, features_cte
from agriprice.plans.series_sql import GATE_CTE, MONTHLY_CTE

# The request CTEs with the day of arrival in place of the reporting date.
_ARRIVED_CTE = RESOLVE_CTE.replace(AS_OF_SQL, "CAST(received_at AS DATE)").replace(
    "SELECT request_id, crop_name", "SELECT CAST(date_trunc('month', received_at) AS DATE) AS asked_in, request_id, crop_name")

_KNOWN_CTE = MONTHLY_CTE + "," + _ARRIVED_CTE + """,
past AS (
  SELECT a.asked_in, m.commodity AS crop, m.date, m.avg_price, m.min_price, m.max_price,
         row_number() OVER (PARTITION BY a.asked_in, m.commodity ORDER BY m.date DESC) AS rk
  FROM (SELECT DISTINCT asked_in FROM resolved) a JOIN monthly m ON m.date < a.asked_in
  WHERE m.state = 'Tamil Nadu' AND m.commodity IN ('Rice', 'Wheat', 'Potatoes', 'Onions', 'Tomatoes',
        'Lentils (moong)', 'Chickpeas', 'Oil (groundnut)', 'Sugar')
),
known AS (
  SELECT asked_in, crop, max(date) AS stats_month, max(avg_price) FILTER (rk = 1) AS lag_1,
         coalesce(min(min_price), 0.8 * max(avg_price) FILTER (rk = 1)) AS min_price,
         coalesce(max(max_price), 1.2 * max(avg_price) FILTER (rk = 1)) AS max_price,
         coalesce(stddev_samp(avg_price), 0.0) AS std_price
  FROM past WHERE rk <= 12 GROUP BY ALL
),
keyed AS (
  SELECT r.*, coalesce(k1.crop, k2.crop, k3.crop) AS stats_key
  FROM resolved r
  LEFT JOIN known k1 ON k1.asked_in = r.asked_in AND k1.crop = r.crop_name
  LEFT JOIN known k2 ON k2.asked_in = r.asked_in AND k2.crop = trim(split_part(r.crop_name, '(', 1))
  LEFT JOIN known k3 ON k3.asked_in = r.asked_in AND k3.crop = 'Rice'
),
looked AS (
  SELECT q.*, k.stats_month, k.lag_1 AS s_lag_1, k.min_price AS s_min_price, k.max_price AS s_max_price, k.std_price AS s_std_price
  FROM keyed q LEFT JOIN known k ON k.asked_in = q.asked_in AND k.crop = q.stats_key
)"""

SCORE_REQUESTS_AS_OF_SQL = "WITH RECURSIVE " + _KNOWN_CTE + SCORED_CTE[SCORED_CTE.index(features_cte("looked", "feats")):] + """
SELECT r.request_id, r.crop_name, r.state, s.stats_key, s.stats_month, r.model_id, r.predicted_price, r.status, r.change_pct,
       r.change_amount, r.target_month, r.target_year, r.base_price, r.error
FROM responses r JOIN scored s ON s.request_id = r.request_id"""

MODELS_TO_TRAIN_NEXT_SQL = "WITH " + GATE_CTE + "," + RESOLVE_CTE + f""",
asked AS (SELECT lower(trim(state)) AS state, {SLUG_SQL.format(c='trim(crop_name)')} AS slug, count(*) AS requests, count(model_error) AS unanswered
          FROM resolved GROUP BY ALL),
g AS (SELECT lower(trim(state)) AS state, {SLUG_SQL.format(c='trim(commodity)')} AS slug, max(feature_rows) AS feature_rows, bool_or(passes) AS trainable
      FROM gate GROUP BY ALL),
missing AS (
  SELECT * FROM asked a WHERE NOT EXISTS (
    SELECT 1 FROM state_catalog c JOIN model_registry r ON r.model_id = c.model_prefix || '_' || a.slug
    WHERE lower(trim(c.state)) = a.state)
)
SELECT state, slug, requests, unanswered, coalesce(feature_rows, 0) AS feature_rows, coalesce(trainable, false) AS trainable,
       CAST(row_number() OVER (ORDER BY coalesce(trainable, false) DESC, requests DESC, state, slug) AS INTEGER) AS rank
FROM missing LEFT JOIN g USING (state, slug)"""
