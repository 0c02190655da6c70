"""DuckDB SQL for the intermediate tables that the other SQL statements build on.

They follow the definitions row by row, with windows and joins, and share no logic with the library.
"""

CELLS = """
SELECT id, item_id, dept_id, cat_id, store_id, state_id, d, sales
FROM sales_wide UNPIVOT INCLUDE NULLS (sales FOR d IN (COLUMNS('^d_')))
"""

DATED_CELLS = f"""
SELECT cells.*, date, wm_yr_wk, weekday, wday, month, year,
       nullif(event_name_1, 'None') AS event_name_1, nullif(event_type_1, 'None') AS event_type_1,
       nullif(event_name_2, 'None') AS event_name_2, nullif(event_type_2, 'None') AS event_type_2,
       snap_ca, snap_tx, snap_wi
FROM ({CELLS}) AS cells JOIN retail_calendar USING (d)
"""

DISTINCT_PRICES = (
    "SELECT DISTINCT store_id, item_id, wm_yr_wk, sell_price FROM sell_prices"
)

USABLE_REPORTS = """
SELECT DISTINCT report_id, item_id, store_id, d, date, sales, reported_at
FROM sales_feed
JOIN retail_calendar USING (d)
SEMI JOIN sales_wide USING (item_id, store_id)
"""

CURRENT_REPORTS = f"""
SELECT * FROM ({USABLE_REPORTS})
QUALIFY row_number() OVER (PARTITION BY item_id, store_id, d ORDER BY reported_at DESC, report_id DESC) = 1
"""

SERIES_DATE_WINDOW = "PARTITION BY item_id, store_id ORDER BY date"
STATE_SNAP_FLAG = "CASE state_id WHEN 'CA' THEN snap_ca WHEN 'TX' THEN snap_tx WHEN 'WI' THEN snap_wi END"


def priced(rows: str, prices: str = DISTINCT_PRICES) -> str:
    """The rows with their week's raw price."""
    return f"""
SELECT days.*, sell_price
FROM ({rows}) AS days LEFT JOIN ({prices}) USING (store_id, item_id, wm_yr_wk)
"""


def cap_outliers_sql(cells: str) -> str:
    """The cells with their filled value, their series' fences and their capped value."""
    return f"""
WITH filled AS (
  SELECT *, last_value(sales IGNORE NULLS) OVER ({SERIES_DATE_WINDOW} ROWS 3 PRECEDING) AS filled
  FROM ({cells})
), fences AS (
  SELECT item_id, store_id, quantile_cont(filled, 0.25) AS q1, quantile_cont(filled, 0.75) AS q3,
         greatest(0, q1 - 1.5 * (q3 - q1)) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
  FROM filled WHERE filled > 0 GROUP BY item_id, store_id
)
SELECT *, CASE WHEN filled IS NULL OR q1 IS NULL THEN filled
               ELSE round_even(least(greatest(filled, lower_fence), upper_fence), 0) END AS capped
FROM filled LEFT JOIN fences USING (item_id, store_id)
"""


def clean_sales_sql(cells: str) -> str:
    """The clean sales of the cells."""
    return f"SELECT date, item_id, store_id, capped::FLOAT::DOUBLE AS sales FROM ({cap_outliers_sql(cells)})"


def clean(cells: str, prices: str = DISTINCT_PRICES) -> str:
    """The clean table of the cells."""
    return f"""
SELECT date, item_id, store_id, state_id, capped::FLOAT AS sales,
       (last_value(sell_price IGNORE NULLS) OVER ({SERIES_DATE_WINDOW}))::FLOAT AS sell_price,
       wm_yr_wk, weekday, month::TINYINT AS month, event_name_1,
       snap_ca::TINYINT AS snap_ca, snap_tx::TINYINT AS snap_tx, snap_wi::TINYINT AS snap_wi
FROM ({priced(cap_outliers_sql(cells), prices)})
"""


def flagged(cells: str, prices: str = DISTINCT_PRICES) -> str:
    """The clean table of the cells with calendar flags."""
    return f"""
SELECT date, item_id, store_id, sales, sell_price, month(date)::TINYINT AS month,
       (isodow(date) - 1)::TINYINT AS day_of_week, (event_name_1 IS NOT NULL)::TINYINT AS is_holiday,
       (isodow(date) >= 6)::TINYINT AS is_weekend, coalesce({STATE_SNAP_FLAG} = 1, false)::TINYINT AS snap
FROM ({clean(cells, prices)})
"""


def full_mean(first_back: int, last_back: int) -> str:
    """The mean sales of a stretch of earlier rows; null unless all have a value."""
    frame = f"({SERIES_DATE_WINDOW} ROWS BETWEEN {first_back} PRECEDING AND {last_back} PRECEDING)"
    rows = first_back - last_back + 1
    return f"CASE WHEN count(sales) OVER {frame} = {rows} THEN avg(sales::DOUBLE) OVER {frame} END"


def lag(rows: int) -> str:
    """The sales that many rows earlier."""
    return f"lag(sales::DOUBLE, {rows}) OVER ({SERIES_DATE_WINDOW})"


HISTORY_FEATURES = f"""
{full_mean(7, 1)} AS rolling_7, {full_mean(28, 1)} AS rolling_28,
{lag(7)} AS lag_7, {lag(14)} AS lag_14, {lag(28)} AS lag_28
"""


def features(cells: str, prices: str = DISTINCT_PRICES) -> str:
    """The feature table of the cells."""
    return f"""
SELECT date, item_id, store_id, sales::DOUBLE AS sales, day_of_week, month, is_holiday, is_weekend, snap,
       sell_price::DOUBLE AS sell_price, {HISTORY_FEATURES}
FROM ({flagged(cells, prices)})
"""


def profile(daily: str, scope: str) -> str:
    """The profile of daily sales. Values are added in sorted order, so that equal series tie."""
    return f"""
SELECT item_id, store_id, avg(sales) AS mean_sales, stddev_samp(sales ORDER BY sales) AS std_sales,
       CASE WHEN mean_sales >= 0.01 THEN std_sales / mean_sales END AS cv,
       count(*) FILTER (sales = 0) / count(*) AS zero_ratio,
       count(*) FILTER (sales IS NULL) / count(*) AS missing_ratio,
       CASE WHEN count(sales) < 2 THEN 0 ELSE regr_slope(sales, day_index) END AS trend_slope,
       count(*) AS total_days,
       CASE WHEN zero_ratio < 0.3 THEN 'regular' ELSE 'intermittent' END AS demand_type,
       '{scope}' AS profile_scope
FROM (SELECT *, row_number() OVER ({SERIES_DATE_WINDOW}) - 1 AS day_index FROM ({daily}))
GROUP BY item_id, store_id
"""


def folds(horizon: int, step: int) -> str:
    """The folds of the default test period."""
    return f"""
SELECT (row_number() OVER (ORDER BY start))::INT AS fold,
       (SELECT min(date) FROM ({DATED_CELLS})) AS train_start,
       start::DATE - 1 AS train_end, start::DATE AS test_start,
       least(start::DATE + {horizon - 1}, DATE '2016-06-19') AS test_end
FROM generate_series(DATE '2016-03-01', DATE '2016-06-19', INTERVAL {step} DAY) AS starts(start)
"""


def pre_test_rows_sql(rows: str) -> str:
    """The rows before the default test period."""
    return f"SELECT * FROM ({rows}) WHERE date < DATE '2016-03-01'"


PRICED_CELLS = priced(DATED_CELLS)
CAPPED_CELLS = cap_outliers_sql(DATED_CELLS)
CLEAN_SALES = clean_sales_sql(DATED_CELLS)
PRE_TEST_PROFILE = profile(pre_test_rows_sql(CLEAN_SALES), "pre_test")
FULL_PROFILE = profile(CLEAN_SALES, "full")
