"""DuckDB reference SQL for `demandprep.queries.exploration`."""

from demandprep.queries.common_sql import (
    CELLS,
    DATED_CELLS,
    STATE_SNAP_FLAG,
    PRICED_CELLS,
)


def _histogram_sql(value_expr: str) -> str:
    return f"""
WITH positive AS (SELECT {value_expr} AS x FROM ({CELLS}) WHERE sales > 0), span AS (
  SELECT IF(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo, max(x) + margin AS hi
  FROM positive HAVING count(*) > 0
), counts AS (
  SELECT least(floor((x - (SELECT lo FROM span)) * 50 / (SELECT hi - lo FROM span)) + 1, 50) AS bin,
         count(*) AS cells
  FROM positive GROUP BY bin
)
SELECT bin::INT AS bin, lo + (bin - 1) * (hi - lo) / 50 AS bin_start, lo + bin * (hi - lo) / 50 AS bin_end,
       coalesce(cells, 0) AS cells
FROM (SELECT unnest(range(1, 51)) AS bin, lo, hi FROM span) LEFT JOIN counts USING (bin)
"""


def _mean_sales_by_sql(group_cols: str, condition: str = "true") -> str:
    return f"""
SELECT {group_cols}, count(sales) AS observed, avg(sales) AS mean_sales
FROM ({DATED_CELLS}) WHERE {condition} GROUP BY ALL
"""


def _category_pivot_sql(pivot_col: str, num_values: int) -> str:
    mean_exprs = ", ".join(
        f"avg(sales) FILTER ({pivot_col} = {n}) AS {pivot_col}_{n}"
        for n in range(1, num_values + 1)
    )
    return f"SELECT cat_id, {mean_exprs} FROM ({DATED_CELLS}) GROUP BY cat_id"


MISSING_SHARE = f"""
SELECT *, 100 * missing / cells AS missing_pct
FROM (
  SELECT unnest(['sales', 'sell_price']) AS column_name, count(*) AS cells,
         count(*) - unnest([count(sales), count(sell_price)]) AS missing
  FROM ({PRICED_CELLS})
)
"""

ZERO_SHARE_BY_STORE = f"""
SELECT grouping(days.store_id) = 1 AS is_total, coalesce(days.store_id, 'ALL') AS store_id, count(*) AS cells,
       count(*) FILTER (sales = 0) AS zero_cells, 100 * zero_cells / cells AS zero_pct
FROM ({CELLS}) AS days GROUP BY ROLLUP (days.store_id)
"""

SALES_HISTOGRAM = _histogram_sql("sales")

LOG_SALES_HISTOGRAMS = f"""
SELECT 1 AS depth, * FROM ({_histogram_sql("ln(1 + sales)")})
UNION ALL
SELECT 2, * FROM ({_histogram_sql("ln(1 + ln(1 + sales))")})
"""

MEAN_BY_MONTH = _mean_sales_by_sql("month")
MEAN_BY_WDAY = _mean_sales_by_sql("wday")
COMPARE_MONTHS = _mean_sales_by_sql("month, cat_id", "month IN (8, 10, 11, 12)")
MONTH_BY_CATEGORY = _category_pivot_sql("month", 12)
WDAY_BY_CATEGORY = _category_pivot_sql("wday", 7)

WEEKEND_LIFT = f"""
SELECT cat_id, avg(sales) FILTER (wday > 2) AS weekday_mean, avg(sales) FILTER (wday <= 2) AS weekend_mean,
       (weekend_mean - weekday_mean) / nullif(weekday_mean, 0) * 100 AS lift_pct
FROM ({DATED_CELLS}) GROUP BY cat_id
"""

EVENT_RANKING = f"""
SELECT event_name_1 AS event_name, count(DISTINCT date) AS event_days, avg(sales) AS mean_sales,
       (row_number() OVER (ORDER BY mean_sales DESC NULLS LAST, event_name))::INT AS sales_rank
FROM ({DATED_CELLS}) WHERE event_name_1 IS NOT NULL GROUP BY event_name_1
"""

SNAP_LIFT = f"""
SELECT state_id, avg(sales) FILTER ({STATE_SNAP_FLAG} = 0) AS other_mean,
       avg(sales) FILTER ({STATE_SNAP_FLAG} = 1) AS snap_mean,
       (snap_mean - other_mean) / nullif(other_mean, 0) * 100 AS lift_pct
FROM ({DATED_CELLS}) WHERE state_id IN ('CA', 'TX', 'WI') GROUP BY state_id
"""

PRICE_TREND = f"""
SELECT date, count(*) AS priced_series, avg(sell_price) AS mean_price
FROM ({PRICED_CELLS}) WHERE sell_price IS NOT NULL GROUP BY date
"""

HIERARCHY_WEEKLY_TOTALS = f"""
SELECT CASE WHEN store_id NOTNULL THEN 'store' WHEN state_id NOTNULL THEN 'state' ELSE 'all' END
         AS place_level,
       coalesce(store_id, state_id, 'ALL') AS place,
       CASE WHEN dept_id NOTNULL THEN 'dept' WHEN cat_id NOTNULL THEN 'cat' ELSE 'all' END AS product_level,
       coalesce(dept_id, cat_id, 'ALL') AS product,
       wm_yr_wk, count(sales) AS observed, coalesce(sum(sales), 0) AS units,
       coalesce(sum(sales * sell_price) FILTER (sell_price > 0), 0) AS revenue
FROM ({PRICED_CELLS})
GROUP BY wm_yr_wk, GROUPING SETS ((), (state_id), (store_id)), GROUPING SETS ((), (cat_id), (dept_id))
"""

EXPLORATION_REPORT = f"""
SELECT 'missing_share' AS section, column_name AS label, missing_pct AS value FROM ({MISSING_SHARE})
UNION ALL SELECT 'zero_share_by_store', store_id, zero_pct FROM ({ZERO_SHARE_BY_STORE})
UNION ALL SELECT 'sales_histogram', bin::VARCHAR, cells FROM ({SALES_HISTOGRAM})
UNION ALL SELECT 'mean_by_month', month::VARCHAR, mean_sales FROM ({MEAN_BY_MONTH})
UNION ALL SELECT 'mean_by_wday', wday::VARCHAR, mean_sales FROM ({MEAN_BY_WDAY})
UNION ALL SELECT 'weekend_lift', cat_id, lift_pct FROM ({WEEKEND_LIFT})
UNION ALL SELECT 'event_ranking', event_name, mean_sales FROM ({EVENT_RANKING})
UNION ALL SELECT 'snap_lift', state_id, lift_pct FROM ({SNAP_LIFT})
UNION ALL SELECT 'price_trend', date::VARCHAR, mean_price FROM ({PRICE_TREND})
"""
