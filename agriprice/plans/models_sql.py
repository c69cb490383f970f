"""Reference SQL (DuckDB dialect) for the saved-model jobs in :mod:`agriprice.plans.models`.

Trees are walked with a recursive CTE, one level per recursion step; a walk
ends at the deepest node it reaches (a leaf, or a split whose chosen child is
missing).
"""

from agriprice.plans.series_sql import CAUSAL_CTE, FEATURES_CTE

SLUG_SQL = "replace(replace(replace(lower({c}), ' ', '_'), '(', ''), ')', '')"

SERVED_CTE = FEATURES_CTE + f""",
served_all AS (
  SELECT r.model_id, f.*
  FROM features f
  JOIN state_catalog c ON c.state = f.state
  JOIN model_registry r ON r.prefix = c.model_prefix AND r.slug = {SLUG_SQL.format(c='f.commodity')}
),
served_num AS (
  SELECT *, row_number() OVER (PARTITION BY model_id, state, commodity ORDER BY date) AS rn,
         count(*) OVER (PARTITION BY model_id, state, commodity) AS n
  FROM served_all
)"""


SERIES_FEATURES = ["year", "month", "quarter", "price_lag_1", "price_lag_2", "price_rolling_3",
                   "min_price", "max_price", "std_price"]


def _long_features(rows: str) -> str:
    """One row per (served row, feature) with its value as DOUBLE, NULL values kept."""
    parts = [f"SELECT model_id, state, commodity, date, '{f}' AS feature, CAST({f} AS DOUBLE) AS v FROM {rows}"
             for f in SERIES_FEATURES]
    return "\n  UNION ALL ".join(parts)


def walk_cte(rows: str) -> str:
    """Recursive walk of every tree of each row's model; ``rows`` names a CTE with served columns."""
    return f""",
fv AS (
  {_long_features(rows)}
),
walk AS (
  SELECT s.model_id, s.state, s.commodity, s.date, n.tree, n.node, n.feature, n.threshold,
         n.left_node, n.right_node, n.value, n.weight, 0 AS depth
  FROM {rows} s JOIN tree_nodes n ON n.model_id = s.model_id AND n.node = 0
  UNION ALL
  SELECT w.model_id, w.state, w.commodity, w.date, n.tree, n.node, n.feature, n.threshold,
         n.left_node, n.right_node, n.value, n.weight, w.depth + 1
  FROM walk w
  JOIN fv ON fv.model_id = w.model_id AND fv.state = w.state AND fv.commodity = w.commodity
         AND fv.date = w.date AND fv.feature = w.feature
  JOIN tree_nodes n ON n.model_id = w.model_id AND n.tree = w.tree
         AND n.node = CASE WHEN fv.v <= w.threshold THEN w.left_node ELSE w.right_node END
  WHERE w.feature IS NOT NULL
),
ends AS (
  SELECT model_id, state, commodity, date, tree, arg_max(weight * value, depth) AS contribution
  FROM walk GROUP BY model_id, state, commodity, date, tree
),
pred AS (
  SELECT e.model_id, e.state, e.commodity, e.date,
         r.base + list_sum(list(e.contribution ORDER BY e.tree)) AS prediction
  FROM ends e JOIN model_registry r ON r.model_id = e.model_id
  GROUP BY e.model_id, e.state, e.commodity, e.date, r.base
)"""


FIXED_MODEL_PREDICTIONS_SQL = "WITH RECURSIVE " + SERVED_CTE + walk_cte("served_all") + """
SELECT s.model_id, s.state, s.commodity, s.date, s.avg_price, p.prediction
FROM served_all s JOIN pred p USING (model_id, state, commodity, date)"""

EVALUATE_SAVED_MODEL_SQL = "WITH RECURSIVE " + SERVED_CTE + """,
test_rows AS (SELECT * FROM served_num WHERE rn > (4 * n) // 5)""" + walk_cte("test_rows") + """,
e AS (
  SELECT t.model_id, t.avg_price AS y, p.prediction AS p,
         avg(t.avg_price) OVER (PARTITION BY t.model_id) AS m
  FROM test_rows t JOIN pred p USING (model_id, state, commodity, date)
),
met AS (
  SELECT model_id, count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
         CASE WHEN count(*) < 2 THEN NULL
              WHEN sum((y - m) * (y - m)) = 0 THEN CASE WHEN sum((y - p) * (y - p)) = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1 - sum((y - p) * (y - p)) / sum((y - m) * (y - m)) END AS r2
  FROM e GROUP BY model_id
)
SELECT r.model_id, coalesce(met.n, 0) AS n, met.mae, met.rmse, met.r2
FROM model_registry r LEFT JOIN met ON met.model_id = r.model_id"""

IMPURITY_CTE = """
tf AS (SELECT model_id, tree, feature, sum(gain) AS g FROM tree_nodes WHERE feature IS NOT NULL GROUP BY 1, 2, 3),
tt AS (SELECT model_id, tree, sum(gain) AS tg FROM tree_nodes WHERE feature IS NOT NULL GROUP BY 1, 2
       HAVING sum(gain) > 0),
nt AS (SELECT model_id, count(*) AS nt FROM tt GROUP BY 1),
sh AS (SELECT tf.model_id, tf.feature, sum(tf.g / tt.tg) AS s FROM tf JOIN tt USING (model_id, tree) GROUP BY 1, 2),
rf AS (SELECT model_id, unnest(features) AS feature FROM model_registry),
imp AS (
  SELECT rf.model_id, rf.feature, CASE WHEN nt.nt IS NULL THEN 0.0 ELSE coalesce(sh.s, 0.0) / nt.nt END AS importance
  FROM rf LEFT JOIN sh USING (model_id, feature) LEFT JOIN nt USING (model_id)
)"""

IMPURITY_IMPORTANCE_SQL = "WITH " + IMPURITY_CTE + "\nSELECT * FROM imp"

TOP_FEATURES_SQL = "WITH " + IMPURITY_CTE + """
SELECT model_id, CAST(rank AS INTEGER) AS rank, feature, importance FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature) AS rank FROM imp
) WHERE rank <= 5"""

ADVICE_BACKTEST_SQL = "WITH RECURSIVE " + CAUSAL_CTE + f""",
later AS (
  SELECT r.model_id, f.* FROM causal f
  JOIN state_catalog c ON c.state = f.state
  JOIN model_registry r ON r.prefix = c.model_prefix AND r.slug = {SLUG_SQL.format(c='f.commodity')}
  WHERE f.date > r.train_end AND f.price_lag_1 > 0
)""" + walk_cte("later") + """,
told AS (
  SELECT l.*, 100 * (greatest(p.prediction, 0) - price_lag_1) / price_lag_1 AS expected,
         100 * (avg_price - price_lag_1) / price_lag_1 AS actual
  FROM later l JOIN pred p USING (model_id, state, commodity, date)
),
judged AS (
  SELECT *, CASE WHEN expected > 5 THEN 'WAIT' WHEN expected < -5 THEN 'SELL' ELSE 'NEUTRAL' END AS status FROM told
)
SELECT model_id, state, commodity, status, count(*) AS months, count(*) FILTER (good) AS right_months,
       100.0 * count(*) FILTER (good) / count(*) AS hit_rate, avg(actual) AS mean_actual_pct
FROM (SELECT *, CASE status WHEN 'WAIT' THEN actual > 0 WHEN 'SELL' THEN actual < 0
                ELSE actual BETWEEN -5 AND 5 END AS good FROM judged)
GROUP BY model_id, state, commodity, status
"""
