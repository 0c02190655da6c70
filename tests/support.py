"""Helpers for building small test inputs and comparing results against DuckDB or expected rows."""

import os
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from demandprep import schemas
from demandprep.operators.days import DayAxis
from demandprep.operators.histories import SALES, Histories
from demandprep.session import create_small_df

TABLES = (
    *("sales_wide", "retail_calendar", "sell_prices", "sales_feed"),
    *("sales_files", "price_files", "sales_followups", "file_series_prices"),
)
# The date labeled d_1, a Saturday.
FIRST_DATE = date(2011, 1, 29)


def day_label(day: date) -> str:
    return f"d_{(day - FIRST_DATE).days + 1}"


def make_calendar_rows(start_date: date, end_date: date) -> list[dict]:
    """Build calendar rows without events. Each week is keyed by the year and week number of its Saturday."""
    rows = []
    for day in (
        start_date + timedelta(n) for n in range((end_date - start_date).days + 1)
    ):
        wday = (day - FIRST_DATE).days % 7 + 1
        saturday = day - timedelta(wday - 1)
        rows.append(
            {
                "date": day,
                "wm_yr_wk": saturday.year * 100
                + (saturday.timetuple().tm_yday - 1) // 7
                + 1,
                "weekday": f"{day:%A}",
                "wday": wday,
                "month": day.month,
                "year": day.year,
                "d": day_label(day),
                "snap_ca": int(day.day <= 10),
                "snap_tx": int(day.day <= 15 and day.day % 2),
                "snap_wi": int(5 < day.day <= 15),
            }
        )
    return rows


def make_arrow_table(rows: Sequence[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table with timezone-naive timestamps, matching the raw inputs."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(schema, timestamp_utc=False)
    )


def make_df(spark: SparkSession, ddl: str, rows: Sequence[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(ddl))


def make_calendar_df(spark: SparkSession, num_days: int) -> DataFrame:
    rows = make_calendar_rows(FIRST_DATE, FIRST_DATE + timedelta(num_days - 1))
    return spark.createDataFrame(make_arrow_table(rows, schemas.CALENDAR))


def make_histories(spark: SparkSession, *series: Sequence[float | None]) -> Histories:
    """Build histories from equal-length series starting at `FIRST_DATE`, as items 0, 1, ... of one CA store."""
    label_types = dict.fromkeys(["item_id", "store_id", "state_id"], schemas.STRING)
    schema = schemas.build_schema(**label_types, **{SALES: ArrayType(schemas.DOUBLE)})
    rows = [
        (str(item_index), "S", "CA", list(sales))
        for item_index, sales in enumerate(series)
    ]
    return Histories(
        create_small_df(spark, rows, schema),
        DayAxis.of(make_calendar_df(spark, len(series[0]))),
    )


def collect_by_series(daily_df: DataFrame, column: str) -> list[list]:
    """Collect a column into one date-ordered list per series. The rows must come from `make_histories`."""
    values_by_item = {}
    for row in sorted(
        daily_df.select("item_id", "date", column).collect(), key=lambda row: row.date
    ):
        values_by_item.setdefault(int(row.item_id), []).append(row[column])
    return [values_by_item[item_index] for item_index in sorted(values_by_item)]


def with_fixed_partitions(spark: SparkSession) -> SparkSession:
    """Return a new session with AQE disabled, so Spark neither coalesces nor splits shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 16)
    return session


def count_rows_per_task(df: DataFrame, column: str) -> list[int]:
    """Count rows per partition. `column` is read so that the join producing it is not optimized away."""
    counts_df = (
        df.select(F.spark_partition_id(), column)
        .groupBy(1)
        .agg(F.count("*"), F.max(column))
    )
    return [row_count for _, row_count, _ in counts_df.collect()]


def writes_days_without_sort(plans: Sequence[str]) -> bool:
    """Return whether at least one plan writes exploded rows without a shuffle, and no such plan sorts them first."""
    write_plans = [
        match[1]
        for plan in plans
        if (match := re.search(r"WriteFiles(.*?)Generate", plan, re.DOTALL))
    ]
    shuffle_free_plans = [
        subplan for subplan in write_plans if "Exchange" not in subplan
    ]
    return bool(shuffle_free_plans) and not any(
        "Sort " in subplan for subplan in shuffle_free_plans
    )


def file_versions(directory: str | Path) -> dict[str, int]:
    """Return the modification time of every file under a directory, keyed by relative path."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in files}


def get_scale_dir(scale: str) -> str:
    """Return the directory of the shared test tables for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(data_dir: str, sql: str, tables: Sequence[str] = TABLES) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in tables:
            path = Path(data_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            if table in sql:
                connection.execute(
                    f"CREATE TABLE {table} AS FROM read_parquet(?)", [str(file_pattern)]
                )
        return connection.sql(sql).to_arrow_table()


def run_sql_to_pandas(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query and return the result as a pandas DataFrame."""
    return run_sql(data_dir, sql).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a floating-point tolerance."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns, strict=True
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            actual_col = actual_col.drop_null().to_numpy()
            expected_col = expected_col.drop_null().to_numpy()
            np.testing.assert_allclose(
                actual_col,
                expected_col,
                1e-9,
                1e-12,
                equal_nan=False,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def collect_row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(tuple, df.collect()))


def replace_nulls_with_nan(table: pa.Table) -> pa.Table:
    """Replace nulls in floating-point columns with NaN, mimicking tools that write missing values that way."""
    columns = (
        col.fill_null(np.nan) if pa.types.is_floating(col.type) else col
        for col in table.columns
    )
    return pa.table(list(columns), table.schema.names)


def _normalize_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = [
        (f.name, pa.timestamp("us") if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(pa.schema(fields)).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
