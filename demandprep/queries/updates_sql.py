"""DuckDB SQL for the results of `demandprep.queries.updates`."""

from demandprep.queries.common_sql import (
    CLEAN_SALES,
    CURRENT_REPORTS,
    DATED_CELLS,
    DISTINCT_PRICES,
    clean,
    clean_sales_sql,
    features,
)
from demandprep.queries.preparation_sql import MODEL_FEATURE_TABLE

_DECIMAL_PATTERN = r"'-?[0-9]+(\.[0-9]+)?'"


def _fields(line_expr: str) -> str:
    return f"""[
  IF(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
  FOR field IN regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
]"""


def _build_field_sql(column: str) -> str:
    return f"fields[list_position(header, '{column}')]"


def _build_validated_lines_sql(
    table: str, required: list[str], keys: list[str], bad_number: str
) -> str:
    return rf"""
WITH files AS (
  SELECT file_id, file_name, received_at, regexp_split_to_array(body, '\r?\n') AS lines,
         {_fields(r"regexp_replace(lines[1], '^\x{FEFF}', '')")} AS header
  FROM {table}
), lines AS (
  SELECT * EXCLUDE (lines), generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text
  FROM files
), parsed AS (
  SELECT *, [IF(text IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null', 'None'), NULL, text)
             FOR text IN {_fields("line_text")}] AS fields
  FROM lines WHERE line_no > 1 AND line_text <> ''
)
SELECT *, '{table}' AS source_table,
       CASE WHEN NOT list_has_all(header, {required}) THEN 'missing_column'
            WHEN len(fields) <> len(header) THEN 'field_count'
            WHEN {" OR ".join(f"{_build_field_sql(key)} IS NULL" for key in keys)} THEN 'null_key'
            WHEN {bad_number} THEN 'bad_number' END AS reason
FROM parsed
"""


def _build_sales_lines_sql(table: str) -> str:
    return _build_validated_lines_sql(
        table,
        required=["item_id", "store_id", "state_id"],
        keys=["item_id", "store_id"],
        bad_number=f"""list_bool_or([
          starts_with(cell[1], 'd_') AND NOT regexp_full_match(cell[2], {_DECIMAL_PATTERN})
          FOR cell IN list_zip(header, fields)])""",
    )


def _build_sales_cells_sql(table: str) -> str:
    return f"""
SELECT file_id, line_no, item_id, store_id, state_id, d, cell::DOUBLE AS sales
FROM (
  SELECT file_id, line_no, {_build_field_sql("item_id")} AS item_id, {_build_field_sql("store_id")} AS store_id,
         {_build_field_sql("state_id")} AS state_id, unnest(header) AS d, unnest(fields) AS cell
  FROM ({_build_sales_lines_sql(table)}) WHERE reason IS NULL
)
WHERE starts_with(d, 'd_')
"""


SALES_LINES = _build_sales_lines_sql("sales_files")

PRICE_LINES = _build_validated_lines_sql(
    "price_files",
    required=["store_id", "item_id", "wm_yr_wk", "sell_price"],
    keys=["store_id", "item_id", "wm_yr_wk"],
    bad_number=f"""NOT regexp_full_match({_build_field_sql("wm_yr_wk")}, '[0-9]{{1,18}}')
      OR NOT regexp_full_match({_build_field_sql("sell_price")}, {_DECIMAL_PATTERN})""",
)

SALES_FILES_INGEST = _build_sales_cells_sql("sales_files")

PRICE_FILES_INGEST = f"""
SELECT file_id, line_no, {_build_field_sql("store_id")} AS store_id, {_build_field_sql("item_id")} AS item_id,
       TRY_CAST({_build_field_sql("wm_yr_wk")} AS BIGINT) AS wm_yr_wk,
       TRY_CAST({_build_field_sql("sell_price")} AS DOUBLE) AS sell_price
FROM ({PRICE_LINES}) WHERE reason IS NULL
"""

REJECTED_FILE_LINES = f"""
SELECT source_table, file_id, file_name, line_no, reason, line_text
FROM (({SALES_LINES}) UNION ALL ({PRICE_LINES})) WHERE reason IS NOT NULL
"""

DELIVERED_CELLS = " UNION ALL ".join(
    f"SELECT cells.*, received_at, {table_no} AS table_no "
    f"FROM ({_build_sales_cells_sql(table)}) AS cells JOIN {table} USING (file_id)"
    for table_no, table in enumerate(["sales_files", "sales_followups"])
)

_ORDER_BY_LATEST_DELIVERY = (
    "ORDER BY received_at DESC, table_no DESC, file_id DESC, line_no DESC"
)
_RECEIVED_CELLS = f"""
WITH dated AS (SELECT * FROM ({DELIVERED_CELLS}) JOIN retail_calendar USING (d)), latest AS (
  SELECT item_id, store_id, date, first(sales {_ORDER_BY_LATEST_DELIVERY}) AS sales FROM dated GROUP BY ALL
), spans AS (
  SELECT item_id, store_id, first(state_id {_ORDER_BY_LATEST_DELIVERY}) FILTER (state_id NOTNULL) AS state_id,
         unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
  FROM dated GROUP BY item_id, store_id
)
SELECT item_id, store_id, state_id, sales, calendar.* REPLACE (nullif(event_name_1, 'None') AS event_name_1)
FROM spans JOIN retail_calendar AS calendar USING (date) LEFT JOIN latest USING (item_id, store_id, date)
"""

CLEAN_RECEIVED_SALES = clean(
    _RECEIVED_CELLS, "SELECT DISTINCT * FROM file_series_prices"
)

LATEST_RECEIVED_PRICES = f"""
SELECT store_id, item_id, wm_yr_wk, sell_price, file_id, received_at, count(*) OVER week AS line_count
FROM ({PRICE_FILES_INGEST}) JOIN price_files USING (file_id) WHERE sell_price > 0
WINDOW week AS (PARTITION BY store_id, item_id, wm_yr_wk)
QUALIFY row_number() OVER (week ORDER BY received_at DESC, file_id DESC, line_no DESC) = 1
"""

PRICE_UPSERT = f"""
SELECT store_id, item_id, wm_yr_wk, coalesce(latest.sell_price, stored.sell_price) AS sell_price, file_id,
       CASE WHEN stored.wm_yr_wk IS NULL THEN 'inserted'
            WHEN file_id NOTNULL AND latest.sell_price IS DISTINCT FROM stored.sell_price THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ({DISTINCT_PRICES}) AS stored
FULL JOIN ({LATEST_RECEIVED_PRICES}) AS latest USING (store_id, item_id, wm_yr_wk)
"""

SALES_UPSERT = f"""
SELECT item_id, store_id, date, IF(report_id IS NULL, stored.sales, latest.sales) AS sales, report_id,
       CASE WHEN stored.date IS NULL THEN 'inserted'
            WHEN report_id NOTNULL AND latest.sales IS DISTINCT FROM stored.sales THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM ({DATED_CELLS}) AS stored FULL JOIN ({CURRENT_REPORTS}) AS latest USING (item_id, store_id, date)
"""


def build_corrected_cells_sql(start_date_sql: str, end_date_sql: str) -> str:
    """Build SQL for one row per series and day in a date range, with current reports overriding sales."""
    return f"""
SELECT item_id, store_id, state_id, sales, report_id,
       calendar.* REPLACE (nullif(event_name_1, 'None') AS event_name_1)
FROM (
  SELECT item_id, store_id, state_id,
         unnest(generate_series(({start_date_sql}), ({end_date_sql}), INTERVAL 1 DAY))::DATE AS date
  FROM sales_wide
)
JOIN retail_calendar AS calendar USING (date)
LEFT JOIN ({SALES_UPSERT}) USING (item_id, store_id, date)
"""


_MIN_SALES_DATE = f"SELECT min(date) FROM ({DATED_CELLS})"
_CORRECTED_HISTORY = build_corrected_cells_sql(
    _MIN_SALES_DATE, f"SELECT max(date) FROM ({DATED_CELLS})"
)
EXTENDED_HISTORY = build_corrected_cells_sql(
    _MIN_SALES_DATE, f"SELECT max(date) FROM ({SALES_UPSERT})"
)
_FEATURES_CHANGED = " OR ".join(
    f"abs(fresh.{name} - stored.{name}) > 1e-9 OR (fresh.{name} IS NULL) <> (stored.{name} IS NULL)"
    for name in ("sales", "rolling_7", "rolling_28", "lag_7", "lag_14", "lag_28")
)

FEATURE_REFRESH = f"""
SELECT fresh.*, IF(stored.date IS NULL, 'inserted', 'updated') AS outcome
FROM ({features(EXTENDED_HISTORY)}) AS fresh
LEFT JOIN ({MODEL_FEATURE_TABLE}) AS stored USING (item_id, store_id, date)
WHERE stored.date IS NULL OR {_FEATURES_CHANGED}
"""

STORE_REBUILD = f"""
WITH days AS (
  SELECT store_id, stored.sales AS before,
         store_id = (SELECT store_id FROM sales_wide GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS rebuilt,
         fresh.sales AS corrected
  FROM ({CLEAN_SALES}) AS stored
  JOIN ({clean_sales_sql(_CORRECTED_HISTORY)}) AS fresh USING (item_id, store_id, date)
)
SELECT store_id, rebuilt, count(*) AS row_count, count(*) - count(sales) AS missing_sales,
       count(*) FILTER (sales IS DISTINCT FROM before) AS changed_rows, coalesce(sum(sales), 0) AS sales_total
FROM (SELECT *, IF(rebuilt, corrected, before) AS sales FROM days) GROUP BY ALL
"""

FEED_TO_WIDE = f"""
SELECT id, item_id, dept_id, cat_id, store_id, state_id,
       {", ".join(f"max(sales) FILTER (d = 'd_{n}') AS d_{n}" for n in range(1942, 1970))}
FROM sales_wide LEFT JOIN ({CURRENT_REPORTS}) USING (item_id, store_id) GROUP BY ALL
"""
