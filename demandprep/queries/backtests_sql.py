"""DuckDB reference SQL for `demandprep.queries.backtests`."""

from demandprep.queries.common_sql import (
    CLEAN_SALES,
    DATED_CELLS,
    PRE_TEST_PROFILE,
    pre_test_rows_sql,
    full_mean,
    lag,
)
from demandprep.queries.preparation_sql import (
    CLEAN_SALES_TABLE,
    MODEL_FEATURE_TABLE,
    WALK_FORWARD_FOLDS,
)

FOLD_ROW_COUNTS = f"""
SELECT folds.*, count(*) FILTER (date <= train_end) AS train_rows,
       count(*) FILTER (date >= test_start) AS test_rows,
       (count(DISTINCT date) FILTER (date >= test_start))::INT AS test_days
FROM ({WALK_FORWARD_FOLDS}) AS folds LEFT JOIN ({DATED_CELLS}) ON date BETWEEN train_start AND test_end
GROUP BY ALL
"""

FOLD_DATASETS = f"""
SELECT fold, IF(date <= train_end, 'train', 'test') AS fold_role, item_id, store_id, count(*) AS row_count,
       min(date) AS first_date, max(date) AS last_date,
       count(sales + sell_price + rolling_7 + rolling_28 + lag_7 + lag_14 + lag_28) AS complete_rows,
       coalesce(sum(sales), 0) AS sales_total
FROM ({WALK_FORWARD_FOLDS}) JOIN ({MODEL_FEATURE_TABLE}) ON date BETWEEN train_start AND test_end
GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH numbers AS (
  SELECT cat_id, COLUMNS(features.* EXCLUDE (date, item_id, store_id))::DOUBLE
  FROM ({pre_test_rows_sql(MODEL_FEATURE_TABLE)}) AS features JOIN sales_wide USING (item_id, store_id)
)
SELECT cat_id, feature, count(value + sales) AS pairs,
       CASE WHEN count(DISTINCT value) FILTER (sales NOTNULL) > 1
             AND count(DISTINCT sales) FILTER (value NOTNULL) > 1 THEN corr(sales, value) END AS correlation
FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (cat_id, sales))))
GROUP BY ALL
"""

HORIZON_SAFE_FEATURES = f"""
WITH days AS (
  SELECT *, {full_mean(6, 0)} AS mean_7, {full_mean(27, 0)} AS mean_28,
         {lag(7)} AS back_7, {lag(14)} AS back_14, {lag(28)} AS back_28
  FROM ({CLEAN_SALES})
)
SELECT fold, day.item_id, day.store_id, day.date, (day.date - train_end)::INT AS horizon_day, day.sales,
       origin.mean_7 AS rolling_7, origin.mean_28 AS rolling_28,
       IF(day.date - 7 <= train_end, day.back_7, NULL) AS lag_7,
       IF(day.date - 14 <= train_end, day.back_14, NULL) AS lag_14,
       IF(day.date - 28 <= train_end, day.back_28, NULL) AS lag_28
FROM ({WALK_FORWARD_FOLDS})
JOIN days AS day ON day.date BETWEEN test_start AND test_end
LEFT JOIN days AS origin
  ON origin.item_id = day.item_id AND origin.store_id = day.store_id AND origin.date = train_end
"""

BASELINE_BACKTEST = f"""
SELECT fold, demand_type, method, count(*) AS scored_rows, avg(abs(forecast - sales)) AS mae,
       sqrt(avg((forecast - sales) ** 2)) AS rmse, sum(sales) AS actual_units, sum(forecast) AS forecast_units
FROM ({HORIZON_SAFE_FEATURES}) UNPIVOT (forecast FOR method IN (rolling_7, rolling_28, lag_14, lag_28))
JOIN ({PRE_TEST_PROFILE}) USING (item_id, store_id)
WHERE sales IS NOT NULL GROUP BY ALL
"""

_LEVELS = "all state store cat dept item state_cat state_dept state_item store_cat store_dept store_item"
_MEMBERSHIPS = " UNION ALL ".join(
    f"SELECT item_id, store_id, '{level}' AS level, [{level.replace('_', '_id, ')}_id] AS ids "
    "FROM (SELECT *, '' AS all_id FROM sales_wide)"
    for level in _LEVELS.split()
)

HIERARCHY_FORECAST_ERROR = f"""
WITH days AS (
  SELECT level, ids, date, coalesce(sum(sales::DOUBLE), 0) AS units,
         coalesce(sum(sales::DOUBLE * sell_price::DOUBLE) FILTER (sales > 0 AND sell_price > 0), 0) AS earned
  FROM ({CLEAN_SALES_TABLE}) JOIN ({_MEMBERSHIPS}) USING (item_id, store_id) GROUP BY ALL
), steps AS (
  SELECT *, lag(units, 14) OVER own AS lag_14,
         IF(date > min(IF(units > 0, date, NULL)) OVER own, units - lag(units) OVER own, NULL) AS step
  FROM days WINDOW own AS (PARTITION BY level, ids ORDER BY date)
), trained AS (
  SELECT fold, test_start, test_end, level, ids, avg(step * step) AS scale,
         avg(units) FILTER (date > train_end - 28) AS rolling_28,
         sum(earned) FILTER (date > train_end - 28) AS weight
  FROM steps JOIN ({WALK_FORWARD_FOLDS}) ON date <= train_end GROUP BY ALL
), scored AS (
  SELECT fold, level, ids, method, scale, weight,
         avg((units - IF(method = 'lag_14', lag_14, rolling_28)) ** 2) AS squared_error
  FROM trained JOIN steps USING (level, ids), unnest(['lag_14', 'rolling_28']) AS methods(method)
  WHERE date BETWEEN test_start AND test_end GROUP BY ALL
)
SELECT fold, level, method, count(*) FILTER (scale > 0) AS group_count,
       coalesce(sum(weight) FILTER (scale > 0), 0) AS revenue,
       sum(weight * sqrt(squared_error / nullif(scale, 0))) / nullif(revenue, 0) AS scaled_error
FROM scored GROUP BY fold, level, method
"""
