"""Per-series window operators for sales data with one row per day.

All operators use the same partitioning and ordering, so chaining them costs a single shuffle and sort. Each
window partition holds one series, so its size is bounded by the calendar. Offsets are in rows, which equal
days as long as a series has exactly one row per date.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from demandprep.functions.numeric import clip_round, iqr_fences
from demandprep.schemas import SERIES_KEY
from demandprep.settings import CleanSettings


def insert_missing_dates(daily: DataFrame, label_cols: Sequence[str] = ()) -> DataFrame:
    """Insert a row for each missing date in a series; non-key columns other than ``label_cols`` are null."""
    last_date = F.coalesce(
        F.date_sub(F.lead("date").over(_series_date_window()), 1), "date"
    )
    preserved_cols = (*SERIES_KEY, *label_cols, "date")
    values = {
        name: F.when(F.col("gap") == 0, F.col(name))
        for name in daily.columns
        if name not in preserved_cols
    }
    return (
        daily.withColumn("skipped", F.datediff(last_date, "date"))
        .withColumn("gap", F.explode(F.sequence(F.lit(0), "skipped")))
        .withColumns(values | {"date": F.date_add("date", "gap")})
        .select(*daily.columns)
    )


def day_index(daily: DataFrame, output_col: str = "day_index") -> DataFrame:
    """Add each row's zero-based position within its series."""
    return daily.withColumn(output_col, F.row_number().over(_series_date_window()) - 1)


def ffill(daily: DataFrame, column: str, limit: int | None = None) -> DataFrame:
    """Forward-fill nulls with the last non-null value, looking back at most ``limit`` rows."""
    frame_start = Window.unboundedPreceding if limit is None else -limit
    fill_window = _series_date_window().rowsBetween(frame_start, Window.currentRow)
    return daily.withColumn(column, F.last(column, ignorenulls=True).over(fill_window))


def cap_outliers(
    daily: DataFrame, column: str, settings: CleanSettings = CleanSettings()
) -> DataFrame:
    """Clip to the IQR fences of each series' positive values and round; series without any are unchanged."""
    value = F.col(column)
    quartiles = F.col("quartiles")
    fit_mask = value > 0
    if settings.fit_before:
        fit_mask &= F.col("date") < settings.fit_before
    full_window = _series_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    fences = iqr_fences(quartiles[0], quartiles[1], settings.fence_width)
    capped = clip_round(value, fences, settings.keep_zeros)
    return (
        daily.withColumn(
            "quartiles",
            F.percentile(F.when(fit_mask, value), [0.25, 0.75]).over(full_window),
        )
        .withColumn(column, F.when(quartiles.isNull(), value).otherwise(capped))
        .drop("quartiles")
    )


def with_lags(daily: DataFrame, column: str, offsets: Mapping[str, int]) -> DataFrame:
    """Add lag columns; ``offsets`` maps each output column name to its lag in rows."""
    window = _series_date_window()
    return daily.withColumns(
        {name: F.lag(column, n).over(window) for name, n in offsets.items()}
    )


def with_rolling_means(
    daily: DataFrame, column: str, window_sizes: Mapping[str, int]
) -> DataFrame:
    """Add rolling means over the preceding rows; ``window_sizes`` maps each output column name to a row count.

    A mean is null unless the window is full and has no nulls. It is computed as a difference of running
    totals, which, unlike a sliding frame, costs the same for any window size.
    """
    window = _series_date_window()
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_totals = {
        "running_units": F.coalesce(F.sum(column).over(preceding_window), F.lit(0.0)),
        "running_count": F.count(column).over(preceding_window),
    }

    def lag_diff(name: str, offset: int) -> Column:
        return F.col(name) - F.lag(name, offset).over(window)

    means = {
        name: F.when(
            lag_diff("running_count", n) == n, lag_diff("running_units", n) / n
        )
        for name, n in window_sizes.items()
    }
    return daily.withColumns(running_totals).withColumns(means).drop(*running_totals)


def _series_date_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("date")
