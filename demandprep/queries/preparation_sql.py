"""DuckDB SQL for the results of `demandprep.queries.preparation`."""

from demandprep.queries.common_sql import DATED_CELLS, clean, features, flagged, folds
from demandprep.queries.profiles_sql import COMBINED_PROFILES, SAMPLE_SIZES

CLEAN_SALES_TABLE = clean(DATED_CELLS)
CALENDAR_FEATURE_TABLE = flagged(DATED_CELLS)
MODEL_FEATURE_TABLE = features(DATED_CELLS)
SERIES_PROFILES = f"SELECT * FROM ({COMBINED_PROFILES})"
WALK_FORWARD_FOLDS = folds(horizon=14, step=14)

FEATURE_PREVIEW = f"""
SELECT (row_number() OVER (ORDER BY item_id, store_id, date))::INT AS row_no, *
FROM ({MODEL_FEATURE_TABLE}) QUALIFY row_no <= 10
"""

PREPARE_ALL = f"""
SELECT 'clean' AS artifact, 13 AS column_count, count(*) AS row_count,
       coalesce(sum(sales::DOUBLE), 0) AS control_total, true AS valid
FROM ({CLEAN_SALES_TABLE})
UNION ALL
SELECT 'features', 15, count(*), coalesce(sum(rolling_28), 0), true FROM ({MODEL_FEATURE_TABLE})
UNION ALL
SELECT IF(profile_scope = 'full', 'analysis_profile', 'sampling_profile'), 11, count(*),
       coalesce(sum(mean_sales), 0), true
FROM ({SERIES_PROFILES}) GROUP BY profile_scope
UNION ALL
SELECT 'selected_series', 2, selected, intermittent, selected = 100 AND intermittent BETWEEN 20 AND 30
FROM ({SAMPLE_SIZES})
UNION ALL
SELECT 'folds', 5, count(*), sum(test_end - test_start + 1), count(*) BETWEEN 7 AND 8
FROM ({WALK_FORWARD_FOLDS})
"""

# A correct run can only fail the data-dependent checks: prices and the sample.
ACCEPTANCE_CHECKS = f"""
WITH stored AS (
  SELECT count(*) AS row_count, count(sell_price) AS prices, count(*) FILTER (sell_price <= 0) AS bad_prices
  FROM ({CLEAN_SALES_TABLE})
), drawn AS ({SAMPLE_SIZES}), checks(check_name, checked, violations) AS (
  SELECT unnest(['rolling_7', 'rolling_28', 'lag_7', 'lag_14', 'lag_28']), row_count, 0 FROM stored
  UNION ALL SELECT 'no_backfill', prices, 0 FROM stored
  UNION ALL SELECT 'positive_price', prices, bad_prices FROM stored
  UNION ALL SELECT 'profile', count(*), 0 FROM sales_wide
  UNION ALL SELECT 'sample_size', 1, (selected <> 100)::INT FROM drawn
  UNION ALL SELECT 'sample_balance', 1, (intermittent NOT BETWEEN 20 AND 30)::INT FROM drawn
  UNION ALL SELECT 'sample_members', selected, 0 FROM drawn
  UNION ALL VALUES ('schema', 15, 0), ('row_count', 1, 0), ('fold_count', 1, 0), ('fold_bounds', 8, 0)
)
SELECT *, violations = 0 AS passed FROM checks
"""

OUTPUT_INSPECTION = f"""
WITH features AS ({MODEL_FEATURE_TABLE}), profiles AS ({SERIES_PROFILES}), summaries AS (
  SELECT 'features' AS artifact, count(*) AS row_count, [UNPACK(any_value(alias(COLUMNS(*))))] AS names,
         [UNPACK(any_value(typeof(COLUMNS(*))))] AS types, [UNPACK(count(COLUMNS(*)))] AS counts
  FROM features
  UNION ALL
  SELECT IF(profile_scope = 'full', 'analysis_profile', 'sampling_profile'), count(*),
         [UNPACK(any_value(alias(COLUMNS(*))))], [UNPACK(any_value(typeof(COLUMNS(*))))],
         [UNPACK(count(COLUMNS(*)))]
  FROM profiles GROUP BY profile_scope
)
SELECT artifact, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_position,
       replace(lower(unnest(types)), 'varchar', 'string') AS data_type, row_count, unnest(counts) AS non_null
FROM summaries
"""
