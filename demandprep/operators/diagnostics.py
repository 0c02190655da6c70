"""Data quality reports on raw sales and the impact of cleaning.

Per-series metrics are computed in the task that reads the series, so daily rows are never shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandprep.functions import arrays
from demandprep.functions.numeric import demand_type
from demandprep.operators.cleaning import (
    cap_outliers,
    forward_fill_gaps,
    with_outlier_fences,
)
from demandprep.operators.days import DayAxis
from demandprep.operators.histories import SALES, Histories
from demandprep.operators.joins import join_calendar
from demandprep.operators.tables import named
from demandprep.schemas import SERIES_KEY
from demandprep.settings import INTERMITTENT, REGULAR, CleanSettings

# Four weeks without a sale suggest that an item was out of stock or delisted.
LONG_ZERO_RUN_DAYS = 28


def count_missing_after_fill(
    raw_histories: Histories,
    by: Sequence[str],
    settings: CleanSettings = CleanSettings(),
) -> DataFrame:
    """Count missing values before and after forward fill, and series that still have gaps, per group."""
    null_count = arrays.count_nulls(F.col(SALES))
    filled = forward_fill_gaps(
        raw_histories.with_columns({"before": null_count}), settings
    )
    nulls_before = F.col("before")
    nulls_after = F.col("after")
    return (
        filled.frame.withColumn("after", null_count)
        .groupBy(*by)
        .agg(
            (F.count("*") * len(raw_histories.days)).alias("cells"),
            F.sum(nulls_before).alias("missing_before"),
            F.sum(nulls_before - nulls_after).alias("filled"),
            F.sum(nulls_after).alias("missing_after"),
            F.count_if(nulls_after > 0).alias("series_with_gaps"),
        )
    )


def compute_outlier_fences(
    raw_histories: Histories, settings: CleanSettings = CleanSettings()
) -> DataFrame:
    """Compute each series' quartiles and IQR fences as used in cleaning, and count the days outside the fences."""
    sales = F.col(SALES)
    lower = F.col("fences.lower_fence")
    upper = F.col("fences.upper_fence")
    return with_outlier_fences(
        forward_fill_gaps(raw_histories, settings), settings
    ).frame.select(
        *SERIES_KEY,
        arrays.count_where(sales, lambda value: value > 0).alias("positive_days"),
        "fences.*",
        arrays.let(
            lower, lambda fence: arrays.count_where(sales, lambda v: v < fence)
        ).alias("days_below"),
        arrays.let(
            upper, lambda fence: arrays.count_where(sales, lambda v: v > fence)
        ).alias("days_above"),
    )


def measure_cap_impact(
    raw_histories: Histories,
    by: Sequence[str],
    settings: CleanSettings = CleanSettings(),
) -> DataFrame:
    """Count the values changed by outlier capping and the series it reclassifies as regular, per group."""
    before, after = F.col("uncapped"), F.col(SALES)

    def count_changes(predicate: Callable[[Column, Column], Column]) -> Column:
        return arrays.count_where(
            F.zip_with(before, after, predicate), lambda is_match: is_match
        )

    def classify_demand(sales: Column) -> Column:
        return demand_type(
            arrays.count_where(sales, lambda value: value == 0)
            / len(raw_histories.days)
        )

    became_regular = (classify_demand(before) == INTERMITTENT) & (
        classify_demand(after) == REGULAR
    )
    series_metrics = {
        "observed": len(raw_histories.days) - arrays.count_nulls(before),
        "lowered": count_changes(lambda old, new: new < old),
        "raised": count_changes(lambda old, new: new > old),
        "zeros_raised": count_changes(lambda old, new: (old == 0) & (new > 0)),
        "units_before": arrays.sum_non_null(before),
        "units_after": arrays.sum_non_null(after),
        "series_made_regular": became_regular.cast("int"),
    }
    filled = forward_fill_gaps(raw_histories, settings).with_columns(
        {"uncapped": F.col(SALES)}
    )
    metrics_df = cap_outliers(filled, settings).frame.select(
        *by, *named(series_metrics)
    )
    return metrics_df.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in series_metrics)
    )


def find_gap_runs(
    raw_histories: Histories,
    settings: CleanSettings = CleanSettings(),
    min_zero_days: int = LONG_ZERO_RUN_DAYS,
) -> DataFrame:
    """Find all runs of missing sales and long runs of zeros, with the number of days forward fill imputes."""
    # Nullable boolean with three states: null for a missing day, true for zero, false for any other value.
    is_zero = F.transform(SALES, lambda value: value == 0)
    gap_runs = F.filter(
        arrays.run_length_encode(
            is_zero, lambda previous, current: ~current.eqNullSafe(previous)
        ),
        lambda run: run["value"].isNull()
        | (run["value"] & (run["length"] >= min_zero_days)),
    )
    is_missing = F.col("value").isNull()
    start = F.col("start")
    length = F.col("length")
    is_leading = start == 0
    is_trailing = start + length == len(raw_histories.days)
    position = (
        F.when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
    )
    filled_days = F.when(
        is_missing & ~is_leading, F.least(length, F.lit(settings.fill_limit))
    )
    return raw_histories.frame.select(*SERIES_KEY, F.inline(gap_runs)).select(
        *SERIES_KEY,
        raw_histories.days.date_at(start).alias("start_date"),
        raw_histories.days.date_at(start + length - 1).alias("end_date"),
        F.when(is_missing, "missing").otherwise("zero").alias("kind"),
        length.alias("run_days"),
        position.otherwise("inner").alias("place"),
        filled_days.otherwise(0).alias("filled_days"),
    )


def find_store_outages(
    sales_df: DataFrame, days: DayAxis, settings: CleanSettings = CleanSettings()
) -> DataFrame:
    """Find runs of consecutive days on which sales are missing for every series in a store.

    Forward fill treats an outage like any other gap, so ``filled_days`` of it get imputed sales even if the
    store was closed. Sales are aggregated first, so the window processes at most one row per store and day.
    """
    outage_days_df = (
        sales_df.groupBy("store_id", "d")
        .agg(F.count("*").alias("series_count"), F.count("sales").alias("observed"))
        .filter(F.col("observed") == 0)
    )
    outage_id = days.day_no(F.col("date")) - F.row_number().over(
        Window.partitionBy("store_id").orderBy("date")
    )
    start = F.min("date")
    length = F.count("*").cast("int")
    filled_days = F.when(
        start > days.first, F.least(length, F.lit(settings.fill_limit))
    ).otherwise(0)
    return (
        join_calendar(outage_days_df, days, "date")
        .withColumn("outage", outage_id)
        .groupBy("store_id", "outage")
        .agg(
            start.alias("start_date"),
            F.max("date").alias("end_date"),
            length.alias("outage_days"),
            filled_days.alias("filled_days"),
            F.max("series_count").alias("series_count"),
        )
        .drop("outage")
    )
