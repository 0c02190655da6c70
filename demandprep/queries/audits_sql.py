"""DuckDB reference SQL for `demandprep.queries.audits`."""

from demandprep.queries.common_sql import CELLS, DATED_CELLS, PRE_TEST_PROFILE, folds
from demandprep.queries.preparation_sql import (
    CALENDAR_FEATURE_TABLE,
    CLEAN_SALES_TABLE,
    MODEL_FEATURE_TABLE,
)


def _describe_columns_sql(table: str) -> str:
    return f"""
SELECT column_name, (row_number() OVER ())::INT AS position,
       IF(column_name IN ('sales', 'sell_price') AND column_type = 'FLOAT', 'DOUBLE', column_type) AS kind
FROM (DESCRIBE {table})
"""


def _schema_audit_sql(stage: str, table: str) -> str:
    return f"""(
WITH expected AS ({_describe_columns_sql(MODEL_FEATURE_TABLE)}), found AS ({_describe_columns_sql(table)})
SELECT '{stage}' AS stage, column_name, expected.position AS expected_position,
       found.position AS found_position,
       CASE WHEN found.position IS NULL THEN 'missing' WHEN found.kind <> expected.kind THEN 'wrong_type'
            WHEN found.position <> expected.position THEN 'misplaced' ELSE 'ok' END AS status,
       (SELECT count(*) FROM found ANTI JOIN expected USING (column_name))::INT AS extra_columns,
       (SELECT count(*) FROM ({table})) AS row_count, (SELECT count(*) FROM ({CELLS})) AS expected_rows
FROM expected LEFT JOIN found USING (column_name)
)"""


def _domain_audit_sql(
    check_name: str, table: str, column: str, allowed_values: str
) -> str:
    return f"""
SELECT '{check_name}' AS check_name, count(*) AS checked,
       count(*) FILTER ({column} IS NULL OR {column} NOT IN ({allowed_values})) AS violations,
       count(*) FILTER ({column} IS NULL) AS null_values,
       count(DISTINCT {column}) FILTER ({column} NOT IN ({allowed_values})) AS distinct_bad
FROM {table}
"""


def _key_audit_sql(check_name: str, table: str, key_columns: str) -> str:
    return f"""
SELECT '{check_name}' AS check_name, coalesce(sum(copies), 0)::BIGINT AS checked, count(*) AS distinct_keys,
       checked - distinct_keys AS violations, count(*) FILTER (copies > 1) AS repeated_keys,
       coalesce(max(copies), 0) AS most_rows
FROM (SELECT count(*) AS copies FROM {table} GROUP BY {key_columns})
"""


def _fold_audit_sql(horizon: int, step: int) -> str:
    return f"""
SELECT {horizon} AS horizon_days, {step} AS step_days, count(*)::INT AS fold_count,
       count(*) IN (7, 8) AS count_ok, (count(*) FILTER (train_end >= test_start))::INT AS train_overlaps,
       (count(*) FILTER (fold < last_fold AND test_end - test_start <> 13))::INT AS wrong_length,
       count(DISTINCT train_start)::INT AS train_starts,
       (count(*) FILTER (NOT EXISTS (FROM covered WHERE date BETWEEN test_start AND test_end)))::INT
         AS empty_folds
FROM (SELECT *, max(fold) OVER () AS last_fold FROM ({folds(horizon, step)}))
"""


AUDIT_FEATURE_SCHEMA = f"""
SELECT * FROM {_schema_audit_sql("clean", CLEAN_SALES_TABLE)}
UNION ALL {_schema_audit_sql("calendar", CALENDAR_FEATURE_TABLE)}
UNION ALL {_schema_audit_sql("features", MODEL_FEATURE_TABLE)}
"""

AUDIT_POSITIVE_PRICES = f"""
SELECT source_table, store_id, count(sell_price) AS checked, count(*) FILTER (sell_price <= 0) AS violations,
       count(DISTINCT item_id) FILTER (sell_price <= 0) AS items_affected, min(sell_price) AS lowest_price
FROM (
  SELECT 'sell_prices' AS source_table, store_id, item_id, sell_price FROM sell_prices
  UNION ALL SELECT 'clean', store_id, item_id, sell_price::DOUBLE FROM ({CLEAN_SALES_TABLE})
)
GROUP BY ALL
"""

AUDIT_VALUE_DOMAINS = " UNION ALL ".join(
    [
        _domain_audit_sql(
            "profile_scope", f"({PRE_TEST_PROFILE})", "profile_scope", "'pre_test'"
        ),
        _domain_audit_sql(
            "demand_type",
            f"({PRE_TEST_PROFILE})",
            "demand_type",
            "'regular', 'intermittent'",
        ),
        _domain_audit_sql("wide_state", "sales_wide", "state_id", "'CA', 'TX', 'WI'"),
        _domain_audit_sql("feed_state", "sales_feed", "state_id", "'CA', 'TX', 'WI'"),
        _domain_audit_sql(
            "feed_day", "sales_feed", "d", "SELECT d FROM retail_calendar"
        ),
    ]
)

AUDIT_UNIQUE_KEYS = " UNION ALL ".join(
    [
        _key_audit_sql("series", "sales_wide", "item_id, store_id"),
        _key_audit_sql("calendar_day", "retail_calendar", "d"),
        _key_audit_sql("price_week", "sell_prices", "store_id, item_id, wm_yr_wk"),
        _key_audit_sql("report", "sales_feed", "report_id"),
        _key_audit_sql("reported_day", "sales_feed", "item_id, store_id, d"),
    ]
)

AUDIT_FOLD_SETTINGS = f"""
WITH covered AS (SELECT DISTINCT date FROM ({DATED_CELLS}))
{_fold_audit_sql(14, 14)} UNION ALL {_fold_audit_sql(28, 14)} UNION ALL {_fold_audit_sql(14, 7)}
UNION ALL {_fold_audit_sql(7, 28)}
"""

ORPHAN_SERIES = """
SELECT source_table, item_id, store_id, count(*) AS row_count
FROM (
  SELECT 'sell_prices' AS source_table, item_id, store_id FROM sell_prices
  UNION ALL SELECT 'sales_feed', item_id, store_id FROM sales_feed
)
ANTI JOIN sales_wide USING (item_id, store_id)
WHERE item_id IS NOT NULL AND store_id IS NOT NULL
GROUP BY ALL
"""
