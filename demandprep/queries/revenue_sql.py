"""DuckDB SQL for the results of `demandprep.queries.revenue`."""

from demandprep.queries.cleaning_sql import PRICE_CHANGES, SALES_GAP_RUNS
from demandprep.queries.common_sql import (
    CURRENT_REPORTS,
    DATED_CELLS,
    DISTINCT_PRICES,
    USABLE_REPORTS,
)
from demandprep.queries.updates_sql import PRICE_FILES_INGEST

_ORDER_BY_LATEST_PRICE = (
    "ORDER BY prices.wm_yr_wk DESC, known_at DESC, file_id DESC, line_no DESC"
)

REPORT_PRICE_AS_OF = f"""
WITH prices AS (
  FROM (
    SELECT *, TIMESTAMP '-infinity' AS known_at FROM ({DISTINCT_PRICES})
    UNION ALL BY NAME
    SELECT lines.*, received_at AS known_at
    FROM ({PRICE_FILES_INGEST}) AS lines JOIN price_files USING (file_id)
  )
  WHERE sell_price > 0 AND wm_yr_wk IN (SELECT wm_yr_wk FROM retail_calendar)
), reports AS (
  SELECT usable.*, wm_yr_wk FROM ({USABLE_REPORTS}) AS usable JOIN retail_calendar USING (date)
), priced AS (
  SELECT report_id, first(sell_price {_ORDER_BY_LATEST_PRICE}) AS final_price,
         first(prices {_ORDER_BY_LATEST_PRICE}) FILTER (known_at <= reported_at) AS known
  FROM reports JOIN prices USING (item_id, store_id)
  WHERE prices.wm_yr_wk <= reports.wm_yr_wk GROUP BY report_id
)
SELECT report_id, item_id, store_id, date, reported_at, sales, known.wm_yr_wk AS price_week,
       known.sell_price, known.file_id, sales * known.sell_price AS revenue, final_price
FROM reports LEFT JOIN priced USING (report_id)
"""

_ZERO_RUNS = f"""
SELECT item_id, store_id, start_date AS run_start, end_date AS run_end,
       avg(sales) FILTER (start_date - date BETWEEN 1 AND 28) AS prior_mean
FROM ({SALES_GAP_RUNS}) JOIN ({DATED_CELLS}) USING (item_id, store_id)
WHERE kind = 'zero' GROUP BY ALL
"""

LOST_SALES_ESTIMATE = f"""
WITH runs AS ({_ZERO_RUNS}), spells AS (
  SELECT item_id, store_id, min(date) AS spell_start, max(date) AS spell_end, sell_price
  FROM (
    SELECT *, date - (rank() OVER (PARTITION BY item_id, store_id, sell_price ORDER BY date))::INT AS island
    FROM ({DISTINCT_PRICES}) JOIN retail_calendar USING (wm_yr_wk) WHERE sell_price > 0
  )
  GROUP BY item_id, store_id, sell_price, island
)
SELECT item_id, store_id, run_start, run_end, spell_start, spell_end, sell_price,
       (least(run_end, spell_end) - greatest(run_start, spell_start) + 1)::INT AS overlap_days, prior_mean,
       IF(prior_mean < 0, 0, prior_mean) * overlap_days * sell_price AS lost_revenue
FROM runs JOIN spells USING (item_id, store_id)
WHERE run_start <= spell_end AND spell_start <= run_end
"""

ZERO_RUN_CAUSES = f"""
WITH runs AS ({_ZERO_RUNS}), changes AS (
  SELECT item_id, store_id, min(date) AS repriced_on, change_pct
  FROM ({PRICE_CHANGES}) JOIN retail_calendar USING (wm_yr_wk)
  GROUP BY item_id, store_id, wm_yr_wk, change_pct
), nearest AS (
  SELECT item_id, store_id, run_start, repriced_on, change_pct
  FROM runs JOIN changes USING (item_id, store_id) WHERE abs(repriced_on - run_start) <= 7
  QUALIFY 1 = row_number() OVER (
    PARTITION BY item_id, store_id, run_start ORDER BY abs(repriced_on - run_start), repriced_on
  )
), listed AS (
  SELECT DISTINCT item_id, store_id, run_start, true AS was_listed
  FROM ({DISTINCT_PRICES}) JOIN retail_calendar USING (wm_yr_wk) JOIN runs USING (item_id, store_id)
  WHERE sell_price > 0 AND date BETWEEN run_start AND run_end
)
SELECT item_id, store_id, run_start, run_end, prior_mean, repriced_on, change_pct,
       CASE WHEN was_listed IS NULL THEN 'unlisted' WHEN coalesce(prior_mean, 0) <= 0 THEN 'no_demand'
            WHEN change_pct > 0 THEN 'price_rise' ELSE 'stock_out' END AS cause
FROM runs
LEFT JOIN nearest USING (item_id, store_id, run_start)
LEFT JOIN listed USING (item_id, store_id, run_start)
"""

BEST_SELLER_RANKS = f"""
WITH reports AS ({CURRENT_REPORTS}), totals AS (
  SELECT item_id, store_id, reports.date, count(recent.sales)::INT AS observed_days,
         round(sum(recent.sales), 6) AS units_7d
  FROM reports JOIN reports AS recent USING (item_id, store_id)
  WHERE reports.date - recent.date BETWEEN 0 AND 6 GROUP BY ALL
)
SELECT *, IF(units_7d IS NULL, NULL, dense_rank() OVER in_store)::INT AS store_rank
FROM totals WINDOW in_store AS (PARTITION BY store_id, date ORDER BY units_7d DESC NULLS LAST)
"""

REPORT_VOLUME = """
SELECT report_id, store_id, reported_at,
       count(*) OVER today AS reports, coalesce(sum(amount) OVER today, 0)::DOUBLE AS units,
       count(*) OVER usual AS usual_reports, coalesce(sum(amount) OVER usual, 0)::DOUBLE AS usual_units,
       100 * (reports / nullif(usual_reports, 0) - 1) AS change_pct
FROM (
  SELECT DISTINCT report_id, store_id, reported_at, TRY_CAST(sales AS DECIMAL(24, 6)) AS amount
  FROM sales_feed WHERE store_id IS NOT NULL
)
WINDOW today AS (
  PARTITION BY store_id ORDER BY reported_at
  RANGE BETWEEN INTERVAL 24 HOURS - INTERVAL 1 MICROSECOND PRECEDING AND CURRENT ROW
), usual AS (
  PARTITION BY store_id ORDER BY reported_at
  RANGE BETWEEN INTERVAL 192 HOURS - INTERVAL 1 MICROSECOND PRECEDING AND INTERVAL 168 HOURS PRECEDING
)
"""
