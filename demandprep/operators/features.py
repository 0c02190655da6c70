"""Model features: calendar flags, trailing means and lags."""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from demandprep import schemas
from demandprep.functions import arrays, calendar
from demandprep.operators.folds import for_each_window, windows_with_data
from demandprep.operators.histories import BY_DAY_SUFFIX, SALES, Histories
from demandprep.operators.parcels import NARROW_ROWS, RowBatches
from demandprep.operators.tables import conform_to_schema, named
from demandprep.schemas import DAY_KEY, SERIES_KEY
from demandprep.session import saved, get_task_count_for_rows
from demandprep.settings import LAGS, ROLLING_WINDOWS, SNAP_FLAGS, SplitSettings

FLAG_INPUT_COLUMNS = ["event_name_1", *SNAP_FLAGS.values()]
# About eight million daily rows.
UNPACKED_BYTES_PER_TASK = 112 << 20


def date_flags() -> dict[str, Column]:
    """Return the calendar features derived from the ``date`` column alone."""
    day = F.col("date")
    return {
        "day_of_week": calendar.day_of_week(day),
        "month": calendar.month_of_year(day),
        "is_weekend": calendar.is_weekend(day),
    }


def calendar_flags() -> dict[str, Column]:
    """Return all calendar features. Requires ``date``, ``state_id`` and `FLAG_INPUT_COLUMNS`."""
    return date_flags() | {
        "is_holiday": calendar.is_holiday(F.col("event_name_1")),
        "snap": calendar.snap_flag(F.col("state_id")),
    }


def history_features(sales_col: str = SALES) -> dict[str, Column]:
    """Return trailing means and lags for rows of `Histories.daily`. All of them exclude the current day."""
    return _trailing_means("day_no", sales_col) | _lags(sales_col)


def calendar_features(clean_df: DataFrame) -> DataFrame:
    """Replace the clean table's raw calendar columns with flags."""
    return conform_to_schema(
        clean_df.withColumns(calendar_flags()), schemas.CALENDAR_FEATURES
    )


def build_feature_table(calendar_features_df: DataFrame) -> DataFrame:
    """Build the model input from daily rows with calendar flags, ordered by item, store and date.

    Each task batches its rows by series, so the shuffle and sort handle series rather than daily rows.
    Lags are row-based, so each series must have one row per day.
    """
    daily_columns = ["date", "sales", "sell_price", "is_holiday", "snap"]
    series_df = _collect_sorted_series(
        calendar_features_df.select(*SERIES_KEY, *daily_columns)
    )
    daily_df = (
        series_df.select("*", F.posexplode_outer(SALES).alias("day_no", "sales"))
        .withColumns(
            {name: F.get(name + BY_DAY_SUFFIX, "day_no") for name in daily_columns}
        )
        .withColumns(date_flags() | history_features())
    )
    return conform_to_schema(daily_df, schemas.FEATURES)


def build_features_from_histories(
    histories: Histories, since: date | Column | None = None, extra: Sequence[str] = ()
) -> DataFrame:
    """Build the same rows as `build_feature_table` directly from cleaned histories, avoiding a shuffle.

    The ``extra`` columns of `Histories.daily` are appended after the 15 feature columns.
    """
    price_cast = {
        "sell_price": F.col("sell_price").cast(schemas.CLEAN["sell_price"].dataType)
    }
    daily_df = histories.daily(*FLAG_INPUT_COLUMNS, since=since)
    daily_df = daily_df.withColumns(calendar_flags() | history_features() | price_cast)
    return conform_to_schema(daily_df, schemas.FEATURES, *extra)


def build_horizon_safe_features(
    histories: Histories, split: SplitSettings, extra: Sequence[str] = ()
) -> DataFrame:
    """Build each fold's test rows. To avoid leakage, features use only sales known at the start of the fold."""
    windows = for_each_window(histories.frame, windows_with_data(histories.days, split))
    horizon_day = F.col("horizon_day")
    day_no = F.col("origin") + horizon_day - 1
    test_df = windows.withColumn(
        "horizon_day", F.explode(F.sequence(F.lit(1), "test_days"))
    ).withColumns(
        {
            "day_no": day_no,
            "date": histories.days.date_at(day_no),
            "sales": F.get(SALES, day_no),
        }
    )
    known_lags = {
        name: F.when(horizon_day <= LAGS[name], lag) for name, lag in _lags().items()
    }
    return test_df.select(
        "fold",
        *DAY_KEY,
        horizon_day,
        F.col("sales").cast("double"),
        *named(_trailing_means("origin") | known_lags),
        *extra,
    )


def _collect_sorted_series(daily_df: DataFrame) -> DataFrame:
    """Return one row per series, in key order, with its daily values in date-sorted ``<name>_by_day`` arrays."""
    batches = RowBatches.of(daily_df, SERIES_KEY).transform(
        lambda df: saved(df, NARROW_ROWS)
    )
    key_types = {name: daily_df.schema[name].dataType for name in SERIES_KEY}
    schema = schemas.build_schema(
        **key_types,
        **{f.name + BY_DAY_SUFFIX: ArrayType(f.dataType) for f in batches.schema},
    )
    arrow_schema = to_arrow_schema(schema)

    def to_array_row(key: dict, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [(name, "ascending") for name in rows.column_names],
            null_placement="at_start",
        )
        offsets = pa.array([0, len(rows)], pa.int32())
        day_arrays = (
            pa.ListArray.from_arrays(offsets, column.combine_chunks())
            for column in rows.columns
        )
        return pa.table(
            [*([value] for value in key.values()), *day_arrays], schema=arrow_schema
        )

    (total_bytes,) = batches.frame.agg(F.sum("unpacked_bytes")).first()
    num_partitions = get_task_count_for_rows(
        daily_df.sparkSession, total_bytes or 0, UNPACKED_BYTES_PER_TASK
    )
    range_partitioned = batches.transform(
        lambda df: df.repartitionByRange(num_partitions, *SERIES_KEY)
    )
    return range_partitioned.map_groups(to_array_row, schema)


def _trailing_means(position_col: str, sales_col: str = SALES) -> dict[str, Column]:
    return {
        name: arrays.trailing_mean(sales_col, position_col, n)
        for name, n in ROLLING_WINDOWS.items()
    }


def _lags(sales_col: str = SALES) -> dict[str, Column]:
    return {
        name: arrays.lag_element(sales_col, "day_no", n) for name, n in LAGS.items()
    }
