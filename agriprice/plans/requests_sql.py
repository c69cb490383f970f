"""Reference SQL (DuckDB dialect) for the request jobs in :mod:`agriprice.plans.requests`.

The reporting date is 2026-01-15 (month 1, year 2026).
"""

from agriprice.plans.models_sql import SLUG_SQL
from agriprice.plans.series_sql import MONTHLY_CTE

AS_OF_SQL = "DATE '2026-01-15'"

STATS_CTE = MONTHLY_CTE + """,
st_r AS (
  SELECT commodity AS crop, date, avg_price, min_price, max_price,
         row_number() OVER (PARTITION BY commodity ORDER BY date DESC) AS rk
  FROM monthly
  WHERE state = 'Tamil Nadu' AND commodity IN ('Rice', 'Wheat', 'Potatoes', 'Onions', 'Tomatoes',
        'Lentils (moong)', 'Chickpeas', 'Oil (groundnut)', 'Sugar')
),
st_a AS (
  SELECT crop, max(CASE WHEN rk = 1 THEN avg_price END) AS lag_1,
         max(CASE WHEN rk = 2 THEN avg_price END) AS l2, max(CASE WHEN rk = 2 THEN 1 ELSE 0 END) AS has2,
         min(min_price) AS mn, max(max_price) AS mx, stddev_samp(avg_price) AS sd
  FROM st_r WHERE rk <= 12 GROUP BY crop
),
stats AS (
  SELECT crop, lag_1, CASE WHEN has2 = 1 THEN l2 ELSE lag_1 END AS lag_2,
         coalesce(mn, 0.8 * lag_1) AS min_price, coalesce(mx, 1.2 * lag_1) AS max_price,
         coalesce(sd, 0.0) AS std_price
  FROM st_a
)"""

NORM_CTE = f"""
req1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS _rn FROM price_requests)
         WHERE _rn = 1),
norm AS (
  SELECT request_id, crop_name, coalesce(state, 'Tamil Nadu') AS state, current_price,
         CAST(CASE WHEN month IS NULL OR month = 0 THEN month({AS_OF_SQL}) ELSE month END AS INTEGER) AS month,
         CAST(CASE WHEN year IS NULL OR year = 0 THEN year({AS_OF_SQL}) ELSE year END AS INTEGER) AS year,
         CASE WHEN current_price = 0 THEN 'zero price' END AS error
  FROM req1
),
normq AS (SELECT *, CAST(floor((month - 1) / 3) + 1 AS INTEGER) AS quarter FROM norm)"""

RESOLVE_CTE = NORM_CTE + f""",
rm AS (
  SELECT n.*, coalesce(c.model_prefix, 'tn') AS prefix, {SLUG_SQL.format(c='n.crop_name')} AS slug
  FROM normq n LEFT JOIN state_catalog c ON c.state = n.state
),
resolved AS (
  SELECT rm.*, coalesce(r1.model_id, r2.model_id) AS model_id,
         CASE WHEN coalesce(r1.model_id, r2.model_id) IS NULL THEN 'model not found' END AS model_error
  FROM rm LEFT JOIN model_registry r1 ON r1.model_id = rm.prefix || '_' || rm.slug
          LEFT JOIN model_registry r2 ON r2.model_id = 'tn_' || rm.slug
)"""

LOOKUP_CTE = STATS_CTE + "," + RESOLVE_CTE + """,
sl AS (
  SELECT r.*, coalesce(s1.crop, s2.crop, (SELECT crop FROM stats WHERE crop = 'Rice')) AS stats_key
  FROM resolved r
  LEFT JOIN stats s1 ON s1.crop = r.crop_name
  LEFT JOIN stats s2 ON s2.crop = trim(split_part(r.crop_name, '(', 1))
),
looked AS (
  SELECT sl.*, s.lag_1 AS s_lag_1, s.lag_2 AS s_lag_2, s.min_price AS s_min_price,
         s.max_price AS s_max_price, s.std_price AS s_std_price
  FROM sl LEFT JOIN stats s ON s.crop = sl.stats_key
)"""


def features_cte(src: str, name: str) -> str:
    """Eight request features of rows ``src`` (needs month, quarter, stats columns) as CTE ``name``."""
    return f""",
{name}_sf AS (
  SELECT x.*, coalesce(sf.factor, 1.0) AS f
  FROM (SELECT *, CASE WHEN trim(split_part(crop_name, '(', 1)) IN (SELECT crop FROM seasonal_factors)
                       THEN trim(split_part(crop_name, '(', 1)) ELSE 'Rice' END AS season_crop FROM {src}) x
  LEFT JOIN (SELECT DISTINCT crop, month, factor FROM seasonal_factors) sf
    ON sf.crop = x.season_crop AND sf.month = x.month
),
{name} AS (
  SELECT *,
    CASE WHEN stats_key IS NOT NULL THEN 'stats' ELSE 'cold_start' END AS source,
    CASE WHEN stats_key IS NOT NULL THEN current_price ELSE current_price * f END AS price_lag_1,
    CASE WHEN stats_key IS NOT NULL THEN s_lag_1 ELSE 0.97 * current_price * f END AS price_lag_2,
    CASE WHEN stats_key IS NOT NULL THEN (2 * current_price + s_lag_1) / 3
         ELSE (current_price + current_price * f + 0.97 * current_price * f) / 3 END AS price_rolling_3,
    CASE WHEN stats_key IS NOT NULL
         THEN s_min_price * CASE WHEN s_lag_1 > 0 THEN current_price / s_lag_1 ELSE 1.0 END
         ELSE 0.85 * current_price END AS min_price,
    CASE WHEN stats_key IS NOT NULL
         THEN s_max_price * CASE WHEN s_lag_1 > 0 THEN current_price / s_lag_1 ELSE 1.0 END
         ELSE 1.15 * current_price END AS max_price,
    CASE WHEN stats_key IS NOT NULL
         THEN s_std_price * CASE WHEN s_lag_1 > 0 THEN current_price / s_lag_1 ELSE 1.0 END
         ELSE 0.08 * current_price END AS std_price
  FROM {name}_sf
)"""


REQUEST_FEATURES = ["month", "quarter", "price_lag_1", "price_lag_2", "price_rolling_3",
                    "min_price", "max_price", "std_price"]


def _long_features(src: str, ids: str, features: list[str]) -> str:
    """One row per (ids, feature) with its value as DOUBLE, NULL values kept."""
    parts = [f"SELECT {ids}, '{f}' AS feature, CAST({f} AS DOUBLE) AS v FROM {src}" for f in features]
    return "\n  UNION ALL ".join(parts)


def walk_cte(src: str, name: str) -> str:
    """Model output per (request_id, month) of rows ``src`` with model_id and features, as CTE ``name``."""
    return f""",
{name}_fv AS (
  {_long_features(src, "request_id, month AS m", REQUEST_FEATURES)}
),
{name}_walk AS (
  SELECT s.request_id, s.month AS m, s.model_id, n.tree, n.node, n.feature, n.threshold, n.left_node,
         n.right_node, n.value, n.weight, 0 AS depth
  FROM {src} s JOIN tree_nodes n ON n.model_id = s.model_id AND n.node = 0
  UNION ALL
  SELECT w.request_id, w.m, w.model_id, n.tree, n.node, n.feature, n.threshold, n.left_node,
         n.right_node, n.value, n.weight, w.depth + 1
  FROM {name}_walk w
  JOIN {name}_fv fv ON fv.request_id = w.request_id AND fv.m = w.m AND fv.feature = w.feature
  JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree = w.tree
       AND n.node = CASE WHEN fv.v <= w.threshold THEN w.left_node ELSE w.right_node END
  WHERE w.feature IS NOT NULL
),
{name}_ends AS (
  SELECT request_id, m, model_id, tree, arg_max(weight * value, depth) AS contribution
  FROM {name}_walk GROUP BY request_id, m, model_id, tree
),
{name} AS (
  SELECT e.request_id, e.m AS month, r.base + list_sum(list(e.contribution ORDER BY e.tree)) AS raw
  FROM {name}_ends e JOIN model_registry r ON r.model_id = e.model_id
  GROUP BY e.request_id, e.m, r.base
)"""


SCORED_CTE = LOOKUP_CTE + features_cte("looked", "feats") + """,
ok AS (SELECT * FROM feats WHERE error IS NULL AND model_error IS NULL)""" + walk_cte("ok", "raw") + """,
scored AS (
  SELECT f.*, CASE WHEN f.error IS NOT NULL OR f.model_error IS NOT NULL THEN NULL
                   WHEN r.raw < 0 THEN 0.0 ELSE r.raw END AS p
  FROM feats f LEFT JOIN raw r ON r.request_id = f.request_id
),
responses AS (
  SELECT request_id, crop_name, state, model_id, round(p, 2) AS predicted_price,
         CASE WHEN p IS NULL THEN NULL
              WHEN 100.0 * (p - current_price) / current_price > 5 THEN 'WAIT'
              WHEN 100.0 * (p - current_price) / current_price < -5 THEN 'SELL' ELSE 'NEUTRAL' END AS status,
         100.0 * (p - current_price) / current_price AS change_pct, p - current_price AS change_amount,
         month AS target_month, year AS target_year, current_price AS base_price,
         coalesce(error, model_error) AS error
  FROM scored
)"""

OUTLOOK_CTE = SCORED_CTE + """,
om AS (
  SELECT o.request_id, o.crop_name, o.current_price, o.model_id, o.stats_key, o.s_lag_1, o.s_lag_2,
         o.s_min_price, o.s_max_price, o.s_std_price, CAST(t.m AS INTEGER) AS month,
         CAST(floor((t.m - 1) / 3) + 1 AS INTEGER) AS quarter
  FROM ok o, range(1, 13) t(m)
)""" + features_cte("om", "ofeats") + walk_cte("ofeats", "oraw") + """,
outlook AS (
  SELECT f.request_id, f.month, f.quarter, CASE WHEN r.raw < 0 THEN 0.0 ELSE r.raw END AS prediction,
         f.current_price
  FROM ofeats f JOIN oraw r ON r.request_id = f.request_id AND r.month = f.month
)"""

NORMALIZE_REQUESTS_SQL = "WITH " + NORM_CTE + """
SELECT request_id, crop_name, state, current_price, month, year, quarter, error FROM normq"""

RESOLVE_REQUEST_MODEL_SQL = "WITH " + RESOLVE_CTE + """
SELECT request_id, prefix, slug, model_id, model_error AS error FROM resolved"""

REQUEST_STATS_LOOKUP_SQL = "WITH " + LOOKUP_CTE + """
SELECT request_id, stats_key, s_lag_1 AS lag_1, s_lag_2 AS lag_2, s_min_price AS min_price,
       s_max_price AS max_price, s_std_price AS std_price FROM looked"""

REQUEST_FEATURES_SQL = "WITH " + LOOKUP_CTE + features_cte("looked", "feats") + """
SELECT request_id, source, month, quarter, price_lag_1, price_lag_2, price_rolling_3,
       min_price, max_price, std_price FROM feats"""

SCORE_PRICE_REQUESTS_SQL = "WITH RECURSIVE " + SCORED_CTE + "\nSELECT * FROM responses"

YEAR_OUTLOOK_SQL = "WITH RECURSIVE " + OUTLOOK_CTE + """
SELECT request_id, month, quarter, prediction FROM outlook"""

OUTLOOK_BEST_WORST_SQL = "WITH RECURSIVE " + OUTLOOK_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY prediction DESC, month) AS b,
         row_number() OVER (PARTITION BY request_id ORDER BY prediction ASC, month) AS w,
         max(prediction) OVER (PARTITION BY request_id) - min(prediction) OVER (PARTITION BY request_id) AS price_range
  FROM outlook
)
SELECT request_id, month, prediction,
       CASE WHEN b = 1 THEN 'Best' WHEN w = 1 THEN 'Worst' END AS label, price_range,
       100.0 * (prediction - current_price) / current_price AS change_pct
FROM ranked"""

HISTORY_WITH_FORECAST_SQL = "WITH RECURSIVE " + SCORED_CTE + """,
h AS (
  SELECT commodity AS stats_key, date, avg_price,
         row_number() OVER (PARTITION BY commodity ORDER BY date DESC) AS r
  FROM monthly WHERE state = 'Tamil Nadu'
),
h12 AS (SELECT * FROM h WHERE r <= 12),
k AS (SELECT stats_key, max(date) AS last, count(*) AS k FROM h12 GROUP BY stats_key),
sc AS (SELECT request_id, stats_key, p FROM scored WHERE p IS NOT NULL AND stats_key IS NOT NULL)
SELECT sc.request_id, CAST(k.k - h12.r + 1 AS INTEGER) AS point, 'history' AS kind,
       CAST(last_day(h12.date) AS DATE) AS date, h12.avg_price AS price
FROM sc JOIN h12 ON h12.stats_key = sc.stats_key JOIN k ON k.stats_key = sc.stats_key
UNION ALL
SELECT sc.request_id, CAST(k.k + 1 AS INTEGER), 'forecast', CAST(last_day(k.last + INTERVAL 1 MONTH) AS DATE), sc.p
FROM sc JOIN k ON k.stats_key = sc.stats_key"""

DISPLAY_AMOUNTS_SQL = "WITH RECURSIVE " + SCORED_CTE + """
SELECT request_id, '₹' || format('{:,.2f}', predicted_price) AS predicted_text,
       '₹' || format('{:,.2f}', base_price) AS base_text,
       format('{:+.1f}', change_pct) || '%' AS change_text
FROM responses WHERE error IS NULL"""

CATALOG_LOOKUP_SQL = "WITH " + NORM_CTE + """,
st AS (SELECT state FROM state_catalog UNION SELECT state FROM norm)
SELECT st.state, c.state IS NOT NULL AS in_catalog,
       coalesce(c.crops, CAST([] AS VARCHAR[])) AS crops,
       coalesce(c.districts, ['All Districts']) AS districts
FROM st LEFT JOIN state_catalog c ON c.state = st.state"""

SELLING_PERIOD_LOOKUP_SQL = """
SELECT r.crop_name, coalesce(p.months, 'Varies') AS months,
       coalesce(p.reason, 'Consult local agricultural officer') AS reason
FROM (SELECT DISTINCT crop_name FROM price_requests) r
LEFT JOIN selling_periods p ON p.crop = r.crop_name"""

MODEL_INFO_LOOKUP_SQL = "WITH " + RESOLVE_CTE + """,
pairs AS (SELECT DISTINCT state, crop_name, model_id FROM resolved)
SELECT p.state, p.crop_name, p.model_id,
       CASE WHEN isnan(r.r2) THEN NULL ELSE r.r2 END * 100 AS accuracy,
       CASE WHEN isnan(r.mae) THEN NULL ELSE r.mae END AS mae,
       CASE WHEN isnan(r.rmse) THEN NULL ELSE r.rmse END AS rmse,
       r.kind, CAST(len(r.features) AS INTEGER) AS feature_count,
       CAST(year(r.train_start) AS VARCHAR) || '-' || CAST(year(r.train_end) AS VARCHAR) AS training_period,
       r.source
FROM pairs p LEFT JOIN model_registry r ON r.model_id = p.model_id"""

FARMER_ADVICE_SQL = "WITH RECURSIVE " + OUTLOOK_CTE + """,
ends_of_year AS (
  SELECT request_id, first(month ORDER BY prediction DESC, month) AS best_month,
         first(month ORDER BY prediction, month) AS worst_month
  FROM outlook GROUP BY request_id
)
SELECT r.request_id, r.status,
       CASE r.status WHEN 'WAIT' THEN 'Wait to Sell - Prices Expected to Rise'
            WHEN 'SELL' THEN 'Sell Now - Prices May Drop' ELSE 'Stable Market - Your Choice' END AS message,
       CASE r.status
         WHEN 'WAIT' THEN printf('Prices are projected to increase by %.1f%%. Consider holding your produce for better returns.', abs(change_pct))
         WHEN 'SELL' THEN printf('Prices are projected to decrease by %.1f%%. Consider selling now to avoid losses.', abs(change_pct))
         ELSE printf('Prices are relatively stable (change: %s%.1f%%). Decision depends on your storage capacity and immediate needs.',
                     CASE WHEN change_pct < 0 THEN '-' ELSE '+' END, abs(change_pct)) END AS advice,
       e.best_month, e.worst_month, coalesce(p.months, 'Varies') AS selling_months,
       coalesce(p.reason, 'Consult local agricultural officer') AS selling_reason
FROM responses r LEFT JOIN ends_of_year e USING (request_id) LEFT JOIN selling_periods p ON p.crop = r.crop_name
WHERE r.error IS NULL
"""
