"""Exploratory analysis of the raw sales: seasonality, events, missing values and totals.

Cells are first pre-aggregated map-side to totals per day and group. The calendar is joined to those
totals, and every mean is computed as a ratio of their sums.
"""

from collections.abc import Callable, Iterable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandprep.functions import arrays, calendar
from demandprep.functions.numeric import pct_lift, percent, total
from demandprep.operators.days import DayAxis
from demandprep.operators.histories import BY_DAY_SUFFIX, Histories
from demandprep.operators.joins import join_calendar
from demandprep.operators.tables import aggregate_to_rows, record
from demandprep.settings import SNAP_FLAGS

ALL = "ALL"
MONTHS = range(1, 13)
WDAYS = range(1, 8)
LOCATION_LEVELS = {"all": None, "state": "state_id", "store": "store_id"}
PRODUCT_LEVELS = {"all": None, "cat": "cat_id", "dept": "dept_id"}


def aggregate_daily_totals(
    cells: DataFrame, days: DayAxis, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``observed`` cell counts and ``units`` per group and day label ``d``, and join the calendar."""
    totals = cells.groupBy(*by, "d").agg(
        F.count("sales").alias("observed"), total("sales").alias("units")
    )
    return join_calendar(
        totals, days, "date", "month", "wday", "event_name_1", *SNAP_FLAGS.values()
    )


def mean_sales_by_group(totals: DataFrame, *by: str) -> DataFrame:
    """Return the observed cell count and mean sales per group."""
    observed = F.sum("observed").alias("observed")
    return totals.groupBy(*by).agg(observed, _mean_sales().alias("mean_sales"))


def pivot_mean_sales(
    totals: DataFrame, index: str, column: str, values: Iterable[int]
) -> DataFrame:
    """Pivot mean sales into one ``<column>_<value>`` column per value."""
    means = (
        _mean_sales(F.col(column) == value).alias(f"{column}_{value}")
        for value in values
    )
    return totals.groupBy(index).agg(*means)


def weekend_lift(totals: DataFrame, by: str) -> DataFrame:
    """Return mean weekday sales, mean weekend sales and the weekend lift per group."""
    is_weekend = calendar.is_weekend(F.col("date"))
    return _compute_lift(
        totals, by, is_weekend, base="weekday_mean", treated="weekend_mean"
    )


def snap_lift(totals: DataFrame) -> DataFrame:
    """Return mean sales on non-SNAP and SNAP (food benefit) days, and the lift, per state with a SNAP flag."""
    state = F.col("state_id")
    snap_state_totals = totals.filter(state.isin(*SNAP_FLAGS))
    return _compute_lift(
        snap_state_totals,
        "state_id",
        calendar.snap_flag(state),
        "other_mean",
        "snap_mean",
    )


def event_ranking(totals: DataFrame) -> DataFrame:
    """Rank events by mean sales. The unpartitioned window has at most one row per calendar day."""
    events = (
        totals.dropna(subset=["event_name_1"])
        .groupBy(F.col("event_name_1").alias("event_name"))
        .agg(
            F.count_distinct("date").alias("event_days"),
            _mean_sales().alias("mean_sales"),
        )
    )
    rank_window = Window.orderBy(F.desc_nulls_last("mean_sales"), "event_name")
    return events.withColumn("sales_rank", F.row_number().over(rank_window))


def missing_share(histories: Histories) -> DataFrame:
    """Return the count and percentage of null cells for each daily array of the histories."""
    cell_count = F.count("*") * len(histories.days)

    def missing_stats(array_column: str) -> Column:
        missing = total(array_column)
        return record(
            column_name=array_column.removesuffix(BY_DAY_SUFFIX),
            cells=cell_count,
            missing=missing,
            missing_pct=percent(missing, cell_count),
        )

    null_counts = {
        name: arrays.count_nulls(F.col(name)) for name in histories.day_arrays
    }
    return aggregate_to_rows(
        histories.frame.withColumns(null_counts), map(missing_stats, null_counts)
    )


def compute_zero_share(cells: DataFrame, by: str) -> DataFrame:
    """Compute the percentage of all cells with exactly zero sales, per group and overall."""
    group_counts = cells.groupBy(by).agg(
        F.count("*").alias("cells"), F.count_if(F.col("sales") == 0).alias("zero_cells")
    )
    rollup_df = group_counts.rollup(by).agg(
        (F.grouping(by) == 1).alias("is_total"),
        F.sum("cells").alias("cells"),
        F.sum("zero_cells").alias("zero_cells"),
    )
    return rollup_df.select(
        "is_total",
        F.when(F.col("is_total"), ALL).otherwise(F.col(by)).alias(by),
        "cells",
        "zero_cells",
        percent(F.col("zero_cells"), F.col("cells")).alias("zero_pct"),
    )


def aggregate_weekly_by_hierarchy(priced_histories: Histories) -> DataFrame:
    """Aggregate weekly units and revenue for every combination of location level and product level.

    Rows are pre-aggregated per store and product group before being exploded to the nine combinations.
    """

    def level_value(column: str | None) -> Column:
        return F.col(column) if column else F.lit(ALL)

    level_pairs = [
        record(
            place_level=location_level,
            place=level_value(location_col),
            product_level=product_level,
            product=level_value(product_col),
        )
        for (location_level, location_col), (product_level, product_col) in product(
            LOCATION_LEVELS.items(), PRODUCT_LEVELS.items()
        )
    ]
    sums = [total(name).alias(name) for name in ("observed", "units", "revenue")]
    return (
        priced_histories.weekly()
        .withColumn(
            "revenue",
            F.when(F.col("sell_price") > 0, F.col("units") * F.col("sell_price")),
        )
        .groupBy("state_id", "store_id", "cat_id", "dept_id", "wm_yr_wk")
        .agg(*sums)
        .select("*", F.inline(F.array(*level_pairs)))
        .groupBy("place_level", "place", "product_level", "product", "wm_yr_wk")
        .agg(*sums)
    )


def compute_correlations(
    df: DataFrame, by: str, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's Pearson correlation with the target per group, over rows where both are non-null.

    Rows are pre-aggregated by the null pattern of their features, so all features share the target's sums.
    """

    def summary_stats(name: str) -> Column:
        x, y = f"double({name})", f"double({target})"
        fields = (
            f"min({x}) AS low, max({x}) AS high, sum({x}) AS x, sum({x} * {x}) AS xx"
        )
        return F.expr(f"struct({fields}, sum({x} * {y}) AS xy)").alias(name)

    null_mask = F.expr(
        " | ".join(
            f"IF({name} IS NULL, {2**n}L, 0L)" for n, name in enumerate(features)
        )
    )
    feature_stats = F.array(
        *(record(feature=name, own=F.col(name)) for name in features)
    )
    partial_stats = (
        df.groupBy(by, F.isnotnull(target).alias("has_target"), null_mask)
        .agg(F.count("*").alias("count"), *map(summary_stats, [*features, target]))
        .select(
            by,
            "has_target",
            "count",
            F.col(target).alias("other"),
            F.inline(feature_stats),
        )
    )
    is_complete_pair = F.col("has_target") & F.isnotnull("own.x")

    def agg_pairs(agg_func: Callable[[Column], Column], name: str) -> Column:
        return agg_func(F.when(is_complete_pair, F.col(name)))

    def centered_sum(products: str, left: str, right: str) -> Column:
        return (
            agg_pairs(F.sum, products)
            - agg_pairs(F.sum, left) * agg_pairs(F.sum, right) / pair_count
        )

    def has_variance(side: str) -> Column:
        return agg_pairs(F.min, f"{side}.low") < agg_pairs(F.max, f"{side}.high")

    pair_count = agg_pairs(total, "count")
    sum_squares_product = centered_sum("own.xx", "own.x", "own.x") * centered_sum(
        "other.xx", "other.x", "other.x"
    )
    pearson = F.try_divide(
        centered_sum("own.xy", "own.x", "other.x"), F.sqrt(sum_squares_product)
    )
    return partial_stats.groupBy(by, "feature").agg(
        pair_count.alias("pairs"),
        F.when(has_variance("own") & has_variance("other"), pearson).alias(
            "correlation"
        ),
    )


def _mean_sales(condition: Column | None = None) -> Column:
    """Return an aggregate expression for mean sales per observed cell, over the totals matching ``condition``."""
    predicate = F.lit(True) if condition is None else condition
    units, observed = (
        F.sum(F.when(predicate, F.col(name))) for name in ("units", "observed")
    )
    return F.try_divide(units, observed)


def _compute_lift(
    totals: DataFrame, by: str, flag: Column, base: str, treated: str
) -> DataFrame:
    means = totals.groupBy(by).agg(
        _mean_sales(flag == 0).alias(base), _mean_sales(flag == 1).alias(treated)
    )
    return means.withColumn("lift_pct", pct_lift(F.col(treated), F.col(base)))
