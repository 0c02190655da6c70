"""DuckDB reference SQL for `demandprep.queries.cleaning`."""

from demandprep.queries.common_sql import (
    CAPPED_CELLS,
    CELLS,
    DATED_CELLS,
    DISTINCT_PRICES,
    PRE_TEST_PROFILE,
    PRICED_CELLS,
    SERIES_DATE_WINDOW,
)
from demandprep.queries.preparation_sql import CLEAN_SALES_TABLE

SALES_LONG = CELLS
RAW_JOINED_PANEL = PRICED_CELLS

CLEAN_KEEP_ZEROS = f"""
SELECT date, item_id, store_id, sales AS raw_sales, IF(filled = 0, 0, capped) AS sales FROM ({CAPPED_CELLS})
"""

STATE_DEMAND_SLICE = f"""
SELECT date, item_id, store_id, sales, sell_price
FROM ({CLEAN_SALES_TABLE}) JOIN ({PRE_TEST_PROFILE}) USING (item_id, store_id)
WHERE state_id = 'CA' AND demand_type = 'intermittent'
"""

MISSING_AFTER_FILL = f"""
SELECT store_id, count(*) AS cells, count(*) - count(sales) AS missing_before,
       count(days.filled) - count(sales) AS filled, count(*) - count(days.filled) AS missing_after,
       count(DISTINCT item_id) FILTER (days.filled IS NULL) AS series_with_gaps
FROM ({CAPPED_CELLS}) AS days GROUP BY store_id
"""

OUTLIER_FENCES = f"""
SELECT item_id, store_id, count(*) FILTER (filled > 0) AS positive_days, q1, q3, lower_fence, upper_fence,
       count(*) FILTER (filled < lower_fence) AS days_below,
       count(*) FILTER (filled > upper_fence) AS days_above
FROM ({CAPPED_CELLS}) GROUP BY ALL
"""

CAP_IMPACT = f"""
WITH days AS (
  SELECT *, count(*) FILTER (filled = 0) OVER series / count(*) OVER series >= 0.3
            AND count(*) FILTER (capped = 0) OVER series / count(*) OVER series < 0.3 AS made_regular
  FROM ({CAPPED_CELLS}) WINDOW series AS (PARTITION BY item_id, store_id)
)
SELECT store_id, cat_id, count(filled) AS observed,
       count(*) FILTER (capped < filled) AS lowered, count(*) FILTER (capped > filled) AS raised,
       count(*) FILTER (filled = 0 AND capped > 0) AS zeros_raised,
       coalesce(sum(filled), 0) AS units_before, coalesce(sum(capped), 0) AS units_after,
       count(DISTINCT item_id) FILTER (made_regular) AS series_made_regular
FROM days GROUP BY ALL
"""

SALES_GAP_RUNS = f"""
WITH days AS (
  SELECT item_id, store_id, date, min(date) OVER () AS first_date, max(date) OVER () AS last_date,
         CASE WHEN sales IS NULL THEN 'missing' WHEN sales = 0 THEN 'zero' END AS kind
  FROM ({DATED_CELLS})
), islands AS (
  SELECT *, date - (row_number() OVER (PARTITION BY item_id, store_id, kind ORDER BY date))::INT AS island
  FROM days WHERE kind IS NOT NULL
)
SELECT item_id, store_id, min(date) AS start_date, max(date) AS end_date, kind, count(*)::INT AS run_days,
       CASE WHEN start_date = first_date AND end_date = last_date THEN 'whole'
            WHEN start_date = first_date THEN 'leading'
            WHEN end_date = last_date THEN 'trailing' ELSE 'inner' END AS place,
       IF(kind = 'missing' AND start_date > first_date, least(run_days, 3), 0) AS filled_days
FROM islands GROUP BY item_id, store_id, kind, island, first_date, last_date
HAVING kind = 'missing' OR count(*) >= 28
"""

STORE_OUTAGES = f"""
WITH days AS (
  SELECT store_id, date, count(*) AS series_count, count(sales) AS observed,
         sum(count(sales)) OVER (PARTITION BY store_id ORDER BY date) AS observed_so_far
  FROM ({DATED_CELLS}) GROUP BY store_id, date
)
SELECT store_id, min(date) AS start_date, max(date) AS end_date, count(*)::INT AS outage_days,
       IF(observed_so_far = 0, 0, least(outage_days, 3)) AS filled_days, series_count
FROM days WHERE observed = 0 GROUP BY store_id, series_count, observed_so_far
"""

PRICE_COVERAGE = f"""
SELECT item_id, store_id, min(date) FILTER (sell_price IS NOT NULL) AS first_priced_date,
       count(sell_price) AS priced_days, count(*) FILTER (prices_so_far = 0) AS leading_days,
       count(*) FILTER (prices_so_far > 0 AND sell_price IS NULL) AS carried_days,
       count(*) FILTER (sell_price IS NULL AND sales > 0) AS unpriced_selling_days,
       coalesce(sum(sales) FILTER (sell_price IS NULL AND sales > 0), 0) AS unpriced_units
FROM (SELECT *, count(sell_price) OVER ({SERIES_DATE_WINDOW}) AS prices_so_far FROM ({PRICED_CELLS}))
GROUP BY ALL
"""

PRICE_CHANGES = f"""
SELECT store_id, item_id, wm_yr_wk, lag(wm_yr_wk) OVER weeks AS previous_week,
       sell_price, lag(sell_price) OVER weeks AS previous_price,
       (sell_price - previous_price) / previous_price * 100 AS change_pct
FROM ({DISTINCT_PRICES}) WHERE sell_price > 0
WINDOW weeks AS (PARTITION BY store_id, item_id ORDER BY wm_yr_wk)
QUALIFY sell_price <> previous_price
"""
