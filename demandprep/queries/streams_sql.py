"""DuckDB SQL for the final results of `demandprep.queries.streams`."""

from demandprep.queries.cleaning_sql import OUTLIER_FENCES
from demandprep.queries.common_sql import (
    CURRENT_REPORTS,
    DATED_CELLS,
    DISTINCT_PRICES,
    HISTORY_FEATURES,
    STATE_SNAP_FLAG,
    USABLE_REPORTS,
    profile,
)
from demandprep.queries.updates_sql import (
    LATEST_RECEIVED_PRICES,
    SALES_UPSERT,
    build_corrected_cells_sql,
)

STREAM_ENRICH_FEED = f"""
WITH enriched AS (
  SELECT report_id, date, (isodow(date) - 1)::TINYINT AS day_of_week,
         (isodow(date) >= 6)::TINYINT AS is_weekend,
         coalesce(event_name_1 <> 'None', false)::TINYINT AS is_holiday,
         coalesce({STATE_SNAP_FLAG}, 0)::TINYINT AS snap, sell_price
  FROM ({USABLE_REPORTS})
  JOIN retail_calendar USING (date)
  JOIN sales_wide USING (item_id, store_id)
  LEFT JOIN ({DISTINCT_PRICES}) USING (store_id, item_id, wm_yr_wk)
)
SELECT report_id, item_id, store_id, d, sales,
       CASE WHEN item_id IS NULL OR store_id IS NULL OR d IS NULL THEN 'null_key'
            WHEN d NOT IN (SELECT d FROM retail_calendar) THEN 'unknown_day'
            WHEN date IS NULL THEN 'unknown_series' ELSE 'ok' END AS status,
       enriched.* EXCLUDE (report_id)
FROM (SELECT DISTINCT * FROM sales_feed) LEFT JOIN enriched USING (report_id)
"""

STREAM_CURRENT_SALES = """
SELECT item_id, store_id, d, report_id, reported_at, sales, note, count(*) OVER reported AS report_count
FROM (SELECT DISTINCT * FROM sales_feed)
WHERE item_id IS NOT NULL AND store_id IS NOT NULL AND d IS NOT NULL
WINDOW reported AS (PARTITION BY item_id, store_id, d)
QUALIFY row_number() OVER (reported ORDER BY reported_at DESC, report_id DESC) = 1
"""

STREAM_PRICE_FILES = LATEST_RECEIVED_PRICES

STREAM_STORE_DAILY_TOTALS = f"""
SELECT store_id, date, count(*) AS series_reported, count(*) FILTER (sales = 0) AS zero_series,
       count(*) FILTER (sales IS NULL) AS null_series, any_value(series) - count(*) AS series_silent,
       coalesce(sum(sales), 0) AS units
FROM ({CURRENT_REPORTS})
JOIN (SELECT store_id, count(*) AS series FROM sales_wide GROUP BY store_id) USING (store_id)
GROUP BY store_id, date
"""

STREAM_SERIES_STATS = f"""
SELECT item_id, store_id, total_days, mean_sales, std_sales, zero_ratio, missing_ratio, demand_type
FROM ({profile(SALES_UPSERT, "full")})
"""

_ALL_DAYS = build_corrected_cells_sql(
    "SELECT min(date) FROM retail_calendar", "SELECT max(date) FROM retail_calendar"
)

STREAM_LAG_FEATURES = f"""
SELECT * EXCLUDE (report_id)
FROM (SELECT item_id, store_id, date, sales, report_id, {HISTORY_FEATURES} FROM ({_ALL_DAYS}))
WHERE report_id IS NOT NULL AND date NOT IN (SELECT date FROM ({DATED_CELLS}))
"""

STREAM_OUTLIER_ALERTS = f"""
SELECT report_id, item_id, store_id, date, reported_at, sales, upper_fence, sales - upper_fence AS excess
FROM ({USABLE_REPORTS}) JOIN ({OUTLIER_FENCES}) USING (item_id, store_id)
WHERE sales > upper_fence
"""

STREAM_REPORT_LATENESS = """
SELECT store_id, report_date, count(*) AS reports, count(*) FILTER (delay > 1) AS late_reports,
       count(*) FILTER (delay > 3) AS very_late_reports, avg(delay) AS mean_delay_days,
       max(delay)::INT AS max_delay_days
FROM (
  SELECT DISTINCT report_id, store_id, reported_at::DATE AS report_date, report_date - date AS delay
  FROM sales_feed JOIN retail_calendar USING (d) WHERE store_id IS NOT NULL
)
GROUP BY ALL
"""

STREAM_REPORT_RATES = """
SELECT store_id, time_bucket(INTERVAL 6 HOUR, reported_at) - back * INTERVAL 6 HOUR AS window_start,
       window_start + INTERVAL 24 HOUR AS window_end, count(*) AS reports,
       count(*) - count(sales) AS empty_reports, count(*) / 24 AS reports_per_hour
FROM (SELECT DISTINCT * FROM sales_feed WHERE store_id IS NOT NULL), range(4) AS slides(back)
GROUP BY store_id, window_start
"""

STREAM_SILENT_SERIES = f"""
WITH marks AS (
  SELECT item_id, store_id, mark, bool_or(is_report) AS is_report
  FROM (
    SELECT item_id, store_id, reported_at AS mark, true AS is_report FROM ({USABLE_REPORTS})
    UNION ALL
    SELECT item_id, store_id, unnest((SELECT [min(reported_at), max(reported_at)] FROM sales_feed)), false
    FROM sales_wide
  )
  GROUP BY ALL
)
SELECT item_id, store_id, lag(mark) OVER (PARTITION BY item_id, store_id ORDER BY mark) AS silent_since,
       silent_since + INTERVAL 72 HOUR AS alert_at, IF(is_report, mark, NULL) AS resumed_at
FROM marks QUALIFY mark > alert_at
"""

STREAM_UPLOAD_SESSIONS = """
WITH paused AS (
  SELECT *, reported_at > lag(reported_at) OVER in_store + INTERVAL 30 MINUTE AS opens
  FROM (SELECT DISTINCT * FROM sales_feed WHERE store_id IS NOT NULL)
  WINDOW in_store AS (PARTITION BY store_id ORDER BY reported_at)
)
SELECT store_id, min(reported_at) AS session_start, max(reported_at) AS session_end, count(*) AS reports,
       count(DISTINCT item_id) AS item_count, count(DISTINCT d) AS day_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY store_id ORDER BY reported_at) AS n FROM paused)
GROUP BY store_id, n
"""

STREAM_REPORT_CORRECTIONS = """
WITH reports AS (SELECT DISTINCT * FROM sales_feed)
SELECT reports.report_id, later.report_id AS correction_id, item_id, store_id, d,
       reports.reported_at, later.reported_at AS corrected_at,
       reports.sales, later.sales AS corrected_sales, later.sales - reports.sales AS sales_change
FROM reports JOIN reports AS later USING (item_id, store_id, d)
WHERE (later.reported_at, later.report_id) > (reports.reported_at, reports.report_id)
  AND later.reported_at <= reports.reported_at + INTERVAL 72 HOUR
"""
