"""Reference SQL of the jobs over the sorted quote history and its markets."""

from agriprice.plans.quotes_sql import CLEAN_QUOTES_CTE

SORTED_QUOTE_HISTORY_SQL = "WITH " + CLEAN_QUOTES_CTE + """
SELECT row_number() OVER (ORDER BY date NULLS FIRST, state_name NULLS FIRST, district_name NULLS FIRST, market_name NULLS FIRST,
         commodity_name NULLS FIRST, variety NULLS FIRST, p_modal NULLS FIRST, p_min NULLS FIRST, p_max NULLS FIRST) AS position,
       date, state_name, district_name, market_name, commodity_name, variety, p_min, p_max, p_modal
FROM clean"""

BEST_PAYING_MARKETS_SQL = "WITH " + CLEAN_QUOTES_CTE + """,
q AS (SELECT *, date_trunc('month', date) AS month FROM clean),
s AS (SELECT * FROM (SELECT state_name, commodity_name, month, avg(p_modal) AS state_price FROM q GROUP BY ALL)
      QUALIFY row_number() OVER (PARTITION BY state_name, commodity_name ORDER BY month DESC) <= 12),
m AS (SELECT state_name, commodity_name, district_name, market_name, month, avg(p_modal) AS price FROM q GROUP BY ALL),
p AS (SELECT state_name, commodity_name, district_name, market_name, count(*) AS months, avg(price) AS avg_price,
             round(avg(100 * (price - state_price) / nullif(state_price, 0)), 6) AS premium_pct
      FROM m JOIN s USING (state_name, commodity_name, month) GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY state_name, commodity_name
                                  ORDER BY premium_pct DESC NULLS LAST, district_name, market_name) AS INTEGER) AS rank
FROM p"""
