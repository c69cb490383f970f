"""Reference SQL (DuckDB dialect) for the backtest jobs in :mod:`agriprice.plans.backtest`."""

from agriprice.plans.series_sql import SPLIT_CTE

CATEGORY_SQL = """CASE WHEN commodity IN ('Rice', 'Wheat') THEN 'Food Grain'
            WHEN commodity IN ('Potatoes', 'Onions', 'Tomatoes') THEN 'Vegetable'
            WHEN contains(commodity, 'Lentils') OR contains(commodity, 'Chickpeas') THEN 'Pulse'
            WHEN contains(commodity, 'Oil') THEN 'Oil' ELSE 'Other' END"""


def _metrics(pred: str, group: str, where: str = "split = 'test'") -> str:
    """Per-group n, mae, rmse, r2, accuracy of forecast ``pred`` over split rows."""
    return f"""
  SELECT {group}, count(*) AS n, avg(abs(avg_price - {pred})) AS mae,
         sqrt(avg((avg_price - {pred}) * (avg_price - {pred}))) AS rmse,
         CASE WHEN count(*) < 2 THEN NULL
              WHEN sum((avg_price - m) * (avg_price - m)) = 0
                THEN CASE WHEN sum((avg_price - {pred}) * (avg_price - {pred})) = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1 - sum((avg_price - {pred}) * (avg_price - {pred})) / sum((avg_price - m) * (avg_price - m))
         END AS r2
  FROM (SELECT *, avg(avg_price) OVER (PARTITION BY {group}) AS m FROM split WHERE {where})
  GROUP BY {group}"""


BOARD_CTE = SPLIT_CTE + f""",
tm AS ({_metrics('price_lag_1', 'state, commodity')}),
span AS (
  SELECT state, commodity, count(*) AS records, avg(avg_price) AS avg_price,
         CAST(year(min(date)) AS VARCHAR) || '-' || CAST(year(max(date)) AS VARCHAR) AS date_range
  FROM monthly GROUP BY 1, 2
),
board AS (
  SELECT tm.state, tm.commodity, {CATEGORY_SQL.replace('commodity', 'tm.commodity')} AS category,
         span.records, tm.n AS test_rows, tm.r2 * 100 AS accuracy, tm.r2, tm.mae, tm.rmse,
         span.avg_price, span.date_range
  FROM tm LEFT JOIN span ON tm.state = span.state AND tm.commodity = span.commodity
)"""

NAIVE_FORECAST_ERRORS_SQL = "WITH " + SPLIT_CTE + """
SELECT state, commodity, date, avg_price AS actual_price, price_lag_1 AS predicted_price,
       avg_price - price_lag_1 AS error,
       CASE WHEN avg_price = 0 THEN NULL ELSE abs((avg_price - price_lag_1) / avg_price * 100) END
         AS error_percentage
FROM split WHERE split = 'test'"""

ERROR_HISTOGRAM_SQL = "WITH " + SPLIT_CTE + """,
e AS (SELECT avg_price - price_lag_1 AS v FROM split WHERE split = 'test'),
b0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM e),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL),
bins AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * (hi - lo) / 10 AS lower, lo + (i + 1) * (hi - lo) / 10 AS upper
         FROM b, range(10) t(i)),
c AS (SELECT CAST(least(floor((v - lo) / ((hi - lo) / 10)), 9) AS INTEGER) AS bin, count(*) AS n
      FROM e, b WHERE v IS NOT NULL GROUP BY 1)
SELECT bins.bin, lower, upper, coalesce(c.n, 0) AS count FROM bins LEFT JOIN c ON bins.bin = c.bin"""

NAIVE_BACKTEST_LEADERBOARD_SQL = "WITH " + BOARD_CTE + "\nSELECT * FROM board"

REGRESSION_METRICS_BY_SPLIT_SQL = "WITH " + SPLIT_CTE + f""",
sm AS ({_metrics('price_lag_1', 'state, commodity, split', 'TRUE')})
SELECT state, commodity, split, n, mae, rmse, r2, r2 * 100 AS accuracy FROM sm"""

COMPARE_FORECASTERS_SQL = "WITH " + SPLIT_CTE + f""",
c AS ({_metrics('price_lag_1', 'state, commodity')}),
b AS ({_metrics('price_lag_2', 'state, commodity')})
SELECT c.state, c.commodity, c.r2 * 100 AS candidate_accuracy, b.r2 * 100 AS baseline_accuracy,
       c.mae AS candidate_mae, b.mae AS baseline_mae, c.rmse AS candidate_rmse, b.rmse AS baseline_rmse,
       c.r2 * 100 - b.r2 * 100 AS gain,
       CASE WHEN c.r2 IS NULL OR b.r2 IS NULL THEN NULL
            WHEN c.r2 * 100 > b.r2 * 100 THEN 'beats baseline'
            WHEN c.r2 * 100 > 85 THEN 'competitive' ELSE 'worse' END AS verdict
FROM c JOIN b ON c.state = b.state AND c.commodity = b.commodity"""

SCORE_BY_GROUP_SQL = "WITH " + BOARD_CTE + """,
g AS (
  SELECT 'category' AS grouping, category AS grp, avg(accuracy) AS mean_accuracy, count(*) AS series
  FROM board GROUP BY category
  UNION ALL
  SELECT 'state', state, avg(accuracy), count(*) FROM board GROUP BY state
)
SELECT *, CAST(row_number() OVER (PARTITION BY grouping ORDER BY mean_accuracy DESC NULLS LAST, grp ASC)
               AS INTEGER) AS rank
FROM g"""

SCORE_PIVOT_SQL = "WITH " + BOARD_CTE + """
SELECT state,
       avg(CASE WHEN category = 'Food Grain' THEN accuracy END) AS food_grain,
       avg(CASE WHEN category = 'Vegetable' THEN accuracy END) AS vegetable,
       avg(CASE WHEN category = 'Pulse' THEN accuracy END) AS pulse,
       avg(CASE WHEN category = 'Oil' THEN accuracy END) AS oil,
       avg(CASE WHEN category = 'Other' THEN accuracy END) AS other
FROM board GROUP BY state"""

LEADERBOARD_SUMMARY_SQL = "WITH " + BOARD_CTE + """,
best AS (SELECT state, commodity, accuracy FROM board WHERE accuracy IS NOT NULL
         ORDER BY accuracy DESC, state, commodity LIMIT 1),
gs AS (SELECT state FROM (SELECT state, avg(accuracy) AS m FROM board GROUP BY state)
       ORDER BY m DESC NULLS LAST, state LIMIT 1)
SELECT count(*) AS series, avg(accuracy) AS mean_accuracy,
       (SELECT state FROM best) AS best_state, (SELECT commodity FROM best) AS best_commodity,
       (SELECT accuracy FROM best) AS best_accuracy, (SELECT state FROM gs) AS best_group_state,
       sum(records) AS total_records, count_if(accuracy > 70) AS above_70,
       count_if(accuracy > 80) AS above_80, count_if(accuracy > 90) AS above_90
FROM board"""

BEST_AND_WORST_SERIES_SQL = "WITH " + BOARD_CTE + """,
r AS (SELECT state, commodity, accuracy,
             row_number() OVER (ORDER BY accuracy DESC NULLS LAST, state, commodity) AS b,
             row_number() OVER (ORDER BY accuracy ASC NULLS FIRST, state DESC, commodity DESC) AS w
      FROM board)
SELECT 'best' AS list, CAST(b AS INTEGER) AS position, state, commodity, accuracy FROM r WHERE b <= 3
UNION ALL
SELECT 'worst', CAST(w AS INTEGER), state, commodity, accuracy FROM r WHERE w <= 3"""

BEST_PER_STATE_SQL = "WITH " + BOARD_CTE + """
SELECT state, commodity, category, records, accuracy, mae, rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY accuracy DESC NULLS LAST, commodity) AS rn
  FROM board) WHERE rn = 1"""

PUBLICATION_SUMMARY_SQL = "WITH " + BOARD_CTE + """,
k AS (
  SELECT *, CASE WHEN state IN ('Tamil Nadu', 'Karnataka', 'Kerala', 'Andhra Pradesh', 'Telangana') THEN 'South'
                 WHEN state IN ('Punjab', 'Haryana', 'Uttar Pradesh', 'Rajasthan', 'Madhya Pradesh') THEN 'North'
                 ELSE 'Other' END AS region
  FROM board WHERE accuracy > 70
),
r AS (SELECT *, row_number() OVER (PARTITION BY region, category ORDER BY accuracy DESC, state, commodity) AS rn
      FROM k)
SELECT region, category, avg(accuracy) AS accuracy,
       max(CASE WHEN rn = 1 THEN commodity || ' (' || state || ')' END) AS best_example,
       sum(records) AS sample_size,
       CASE WHEN avg(accuracy) > 90 THEN 'Excellent' WHEN avg(accuracy) > 80 THEN 'Strong' ELSE 'Good' END AS tier
FROM r GROUP BY region, category"""
