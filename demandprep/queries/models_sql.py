"""DuckDB SQL for the results of `demandprep.queries.models` that have a closed-form solution."""

from demandprep.queries.common_sql import (
    CLEAN_SALES,
    PRE_TEST_PROFILE,
    PRICED_CELLS,
    SERIES_DATE_WINDOW,
    pre_test_rows_sql,
)

SMOOTHED_DEMAND_LEVEL = f"""
WITH series AS (
  SELECT item_id, store_id, count(*) AS observed, list([sales, 0] ORDER BY date) AS states,
         unnest([0.05, 0.1, 0.2, 0.3, 0.5]::DOUBLE[]) AS alpha
  FROM ({pre_test_rows_sql(CLEAN_SALES)}) WHERE sales IS NOT NULL GROUP BY item_id, store_id HAVING count(*) > 1
), fits AS (
  SELECT * EXCLUDE (states),
         list_reduce(states, lambda fit, day:
           [fit[1] + alpha * (day[1] - fit[1]), fit[2] + (day[1] - fit[1]) ** 2]) AS fitted
  FROM series
), good_enough AS (
  SELECT * FROM fits
  QUALIFY fitted[2] <= min(fitted[2]) OVER (PARTITION BY item_id, store_id) * (1 + 1e-9) + 1e-9
)
SELECT item_id, store_id, observed, alpha, fitted[1] AS final_level, sqrt(fitted[2] / (observed - 1)) AS rmse
FROM good_enough QUALIFY alpha = min(alpha) OVER (PARTITION BY item_id, store_id)
"""

INTERMITTENT_DEMAND_RATE = f"""
WITH days AS (
  SELECT *, row_number() OVER ({SERIES_DATE_WINDOW}) AS position FROM ({pre_test_rows_sql(CLEAN_SALES)})
), sales AS (
  SELECT item_id, store_id, sales, position - lag(position, 1, 0) OVER series AS wait,
         IF(row_number() OVER series = 1, 1, 0.1)
           * 0.9 ** (count(*) OVER (PARTITION BY item_id, store_id) - row_number() OVER series) AS weight
  FROM days WHERE sales > 0 WINDOW series AS ({SERIES_DATE_WINDOW})
)
SELECT item_id, store_id, count(weight) AS sale_days, sum(weight * sales) AS smoothed_size,
       sum(weight * wait) AS smoothed_wait, smoothed_size / smoothed_wait AS daily_rate
FROM ({PRE_TEST_PROFILE}) LEFT JOIN sales USING (item_id, store_id)
WHERE demand_type = 'intermittent' GROUP BY item_id, store_id
"""

PRICE_ELASTICITY = f"""
WITH weeks AS (
  SELECT dept_id, id, ln(sell_price) AS log_price, sum(sales) AS units
  FROM ({PRICED_CELLS}) WHERE sell_price > 0
  GROUP BY dept_id, id, wm_yr_wk, sell_price HAVING count(sales) = 7 AND units > 0
), centred AS (
  SELECT dept_id, id, log_price - avg(log_price) OVER series AS x,
         ln(units) - avg(ln(units)) OVER series AS y,
         min(log_price) OVER series < max(log_price) OVER series AS repriced
  FROM weeks WINDOW series AS (PARTITION BY id)
)
SELECT dept_id, count(DISTINCT id) AS series_count, count(*) AS week_count,
       CASE WHEN bool_or(repriced) THEN sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY dept_id
"""
