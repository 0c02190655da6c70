"""DuckDB SQL for the results of `demandprep.queries.profiles`."""

from demandprep.queries.common_sql import (
    DATED_CELLS,
    FULL_PROFILE,
    PRE_TEST_PROFILE,
    pre_test_rows_sql,
    clean,
    clean_sales_sql,
    profile,
)

COMBINED_PROFILES = f"({PRE_TEST_PROFILE}) UNION ALL ({FULL_PROFILE})"

DEMAND_TYPE_COUNTS = f"""
SELECT profile_scope, demand_type, count(*) AS series_count, count(cv) AS with_cv,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY profile_scope) AS share_pct
FROM ({COMBINED_PROFILES}) GROUP BY profile_scope, demand_type
"""

PROFILE_PREVIEW = f"""
SELECT (row_number() OVER (PARTITION BY profile_scope ORDER BY item_id, store_id))::INT AS row_no, *
FROM ({COMBINED_PROFILES}) QUALIFY row_no <= 20
"""

DEMAND_TYPE_DRIFT = f"""
SELECT cat_id, early.demand_type AS pre_test_type, whole.demand_type AS full_type, count(*) AS series_count,
       avg(early.mean_sales) AS pre_test_mean, avg(whole.mean_sales) AS full_mean,
       avg(early.zero_ratio) AS pre_test_zero_ratio, avg(whole.zero_ratio) AS full_zero_ratio
FROM ({PRE_TEST_PROFILE}) AS early
JOIN ({FULL_PROFILE}) AS whole USING (item_id, store_id)
JOIN sales_wide USING (item_id, store_id)
GROUP BY ALL
"""

PROFILE_WITHOUT_LEAKAGE = profile(
    clean_sales_sql(pre_test_rows_sql(DATED_CELLS)), "pre_test"
)
PROFILE_SINCE_LAUNCH = profile(
    f"{pre_test_rows_sql(clean(DATED_CELLS))} AND sell_price NOTNULL", "since_launch"
)


def _build_tertile_sql(column: str) -> str:
    """Build a tertile CASE expression; comparing ranks is equivalent to comparing with interpolated edges."""
    scaled_rank = f"3 * (rank() OVER (ORDER BY {column}) - 1)"
    return f"""
CASE WHEN {scaled_rank} <= count(*) OVER () - 1 THEN 'low'
     WHEN {scaled_rank} <= 2 * (count(*) OVER () - 1) THEN 'mid' ELSE 'high' END
"""


def build_strata_sql(profiles_sql: str) -> str:
    """Build SQL that assigns tertiles and a stratum to each series eligible for sampling."""
    return f"""
SELECT item_id, store_id, demand_type, cv, mean_sales,
       {_build_tertile_sql("cv")} AS cv_tertile, {_build_tertile_sql("mean_sales")} AS mean_tertile,
       cv_tertile || IF(demand_type = 'regular', '_' || mean_tertile, '') AS stratum
FROM ({profiles_sql}) WHERE cv IS NOT NULL
"""


def quotas(strata_sql: str, regular: int, intermittent: int) -> str:
    """Build SQL that allocates the regular and intermittent target sample sizes across strata."""
    return f"""
WITH sizes AS (
  SELECT demand_type, stratum, count(*) AS stratum_size,
         IF(demand_type = 'regular', {regular}, {intermittent}) AS target
  FROM ({strata_sql}) GROUP BY demand_type, stratum
), rounded AS (
  SELECT *, round_even(stratum_size / sum(stratum_size) OVER kind * target, 0)::BIGINT AS rounded_quota,
         row_number() OVER (kind ORDER BY stratum_size DESC, stratum) = 1 AS is_largest
  FROM sizes WINDOW kind AS (PARTITION BY demand_type)
)
SELECT demand_type, stratum, stratum_size, rounded_quota, is_largest,
       (rounded_quota + IF(is_largest, target - sum(rounded_quota) OVER kind, 0))::BIGINT AS quota,
       least(quota, stratum_size) AS drawn
FROM rounded WINDOW kind AS (PARTITION BY demand_type)
"""


SERIES_STRATA = build_strata_sql(PRE_TEST_PROFILE)
STRATUM_QUOTAS = quotas(SERIES_STRATA, regular=75, intermittent=25)

SAMPLE_SIZES = f"""
SELECT coalesce(sum(drawn), 0)::BIGINT AS selected,
       coalesce(sum(drawn) FILTER (demand_type = 'intermittent'), 0)::BIGINT AS intermittent
FROM ({STRATUM_QUOTAS})
"""
