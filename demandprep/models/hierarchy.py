"""Revenue-weighted scaled forecast errors (WRMSSE) at every level of the store and product hierarchy.

Each group's error is divided by the training error of a naive previous-day forecast, which makes
groups of different sizes comparable. A score of 1 matches the naive forecast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.functions import arrays
from demandprep.functions.numeric import total
from demandprep.operators.folds import FoldWindow, for_each_window, windows_with_data
from demandprep.operators.histories import PRICES, SALES, Histories
from demandprep.operators.tables import record
from demandprep.session import checkpointed, get_task_count_for_rows
from demandprep.settings import SplitSettings

LOCATION_COLUMNS = ("state", "store")
PRODUCT_COLUMNS = ("cat", "dept", "item")
LEVELS = [
    (),
    *((name,) for name in (*LOCATION_COLUMNS, *PRODUCT_COLUMNS)),
    *((a, b) for a in LOCATION_COLUMNS for b in PRODUCT_COLUMNS),
]
LAG_DAYS = 14
RECENT_DAYS = 28
# Number of values that a single code-generated aggregation handles efficiently.
VALUES_PER_BLOCK = 32
# Keeps each task's aggregated totals within a few hundred megabytes.
VALUES_PER_TASK = 2_000_000


def compute_hierarchy_errors(
    cleaned_histories: Histories, split: SplitSettings
) -> DataFrame:
    """Compute the revenue-weighted mean ``scaled_error`` per fold, ``level`` and ``method``.

    Only folds with test days and groups whose units vary after their first sale are included. Each group is
    weighted by its revenue in the last four weeks of training.
    """
    windows = windows_with_data(cleaned_histories.days, split)
    n_days = len(cleaned_histories.days)
    units = F.transform(
        SALES, lambda sales: F.coalesce(sales.cast("double"), F.lit(0.0))
    )
    groups_df = _aggregate_group_totals(
        cleaned_histories.frame,
        F.concat(units, _recent_revenue_by_fold(windows)),
        n_days + len(windows),
    ).select(
        "level",
        F.slice("totals", 1, n_days).alias("units"),
        F.slice("totals", n_days + 1, len(windows)).alias("revenues"),
    )
    first_sale = (
        F.array_position(F.transform("units", lambda x: x > 0), True).cast("int") - 1
    )
    min_origin = F.lit(min((window.origin for window in windows), default=0))
    groups_df = groups_df.withColumn("first_sale", first_sale)
    groups_df = groups_df.withColumn(
        "shared_changes", _accumulate_squared_diffs(F.lit(0.0), F.lit(0), min_origin)
    )
    group_folds_df = for_each_window(groups_df, windows).withColumns(
        {
            "scale": _compute_error_scale(min_origin),
            "recent": arrays.partial_trailing_mean(
                F.col("units"), F.col("origin"), RECENT_DAYS
            ),
        }
    )
    forecast_fns = {
        "lag_14": lambda day: F.get("units", day - LAG_DAYS),
        "rolling_28": lambda _: F.col("recent"),
    }
    test_days = F.sequence("origin", F.col("origin") + F.col("test_days") - 1)
    errors = (
        record(method=name, error=_mean_squared_error(test_days, fn))
        for name, fn in forecast_fns.items()
    )

    has_valid_scale = F.col("scale") > 0
    weight = F.when(has_valid_scale, F.get("revenues", "window_no"))
    scaled_error = F.sqrt(F.try_divide("error", "scale"))
    return (
        group_folds_df.select("*", F.inline(F.array(*errors)))
        .groupBy("fold", "level", "method")
        .agg(
            F.count_if(has_valid_scale).alias("group_count"),
            total(weight).alias("revenue"),
            F.try_divide(F.sum(weight * scaled_error), F.sum(weight)).alias(
                "scaled_error"
            ),
        )
    )


def _recent_revenue_by_fold(windows: Sequence[FoldWindow]) -> Column:
    def add_daily_revenue(acc: Column, day: Column) -> Column:
        sales, price = (
            F.get(name, day).cast("float").cast("double") for name in (SALES, PRICES)
        )
        return acc + F.when((sales > 0) & (price > 0), sales * price).otherwise(0.0)

    def sum_recent_revenue(origin: Column) -> Column:
        return F.aggregate(
            F.sequence(origin - RECENT_DAYS, origin - 1), F.lit(0.0), add_daily_revenue
        )

    return F.transform(
        arrays.array_literal([window.origin for window in windows], "int"),
        sum_recent_revenue,
    )


def _aggregate_group_totals(
    series_df: DataFrame, values: Column, length: int
) -> DataFrame:
    """Sum an array column element-wise into ``totals`` for every group at each hierarchy ``level``.

    Arrays are split into fixed-width blocks and summed by hash aggregation, so each task shuffles one partial
    result per block of a large group. Levels above item are rolled up from store-department totals. Item levels
    have too many groups to gain much from partial aggregation, so their series are repartitioned by item first;
    an item has at most one series per store.
    """
    id_cols = [f"{name}_id" for name in (*LOCATION_COLUMNS, *PRODUCT_COLUMNS)]
    sums_sql = ", ".join(f"sum(get(block, {i}))" for i in range(VALUES_PER_BLOCK))
    block_sum = F.expr(f"array({sums_sql})").alias("block")

    def split_into_blocks(df: DataFrame) -> DataFrame:
        starts = F.explode(F.sequence(F.lit(1), F.lit(length), F.lit(VALUES_PER_BLOCK)))
        block = F.slice("values", "start", VALUES_PER_BLOCK)
        return df.withColumn("start", starts).withColumn("block", block)

    def sum_by_level(
        blocks_df: DataFrame, levels: Sequence[tuple[str, ...]], *partition_cols: str
    ) -> DataFrame:
        ids_by_level = {
            "_".join(level) or "all": F.array(*(f"{name}_id" for name in level))
            for level in levels
        }
        group_keys = (
            record(level=level, ids=ids.cast("array<string>"))
            for level, ids in ids_by_level.items()
        )
        return (
            blocks_df.select(
                *partition_cols, "start", "block", F.inline_outer(F.array(*group_keys))
            )
            .groupBy(*partition_cols, "level", "ids", "start")
            .agg(block_sum)
            .groupBy(*partition_cols, "level", "ids")
            .agg(
                F.flatten(
                    F.sort_array(F.collect_list(F.struct("start", "block")))["block"]
                ).alias("totals")
            )
            .drop(*partition_cols)
        )

    series_df = checkpointed(series_df.select(*id_cols, values.alias("values")))
    n_partitions = get_task_count_for_rows(
        series_df.sparkSession, series_df.count() * length, VALUES_PER_TASK
    )
    item_blocks_df = split_into_blocks(series_df.repartition(n_partitions, "item_id"))
    dept_groups = split_into_blocks(series_df).groupBy(
        *(name for name in id_cols if name != "item_id"), "start"
    )
    item_totals_df = sum_by_level(
        item_blocks_df, [level for level in LEVELS if "item" in level], "item_id"
    )
    rollup_totals_df = sum_by_level(
        dept_groups.agg(block_sum), [level for level in LEVELS if "item" not in level]
    )
    return item_totals_df.unionByName(rollup_totals_df)


def _compute_error_scale(min_origin: Column) -> Column:
    """Compute the mean squared day-over-day difference from the first sale to the end of training.

    Returns null if there are no such differences. Those before ``min_origin`` are common to all folds, so
    their sum is precomputed in ``shared_changes``.
    """
    first_day = F.col("first_sale")
    last_day = F.col("origin") - 1
    sum_squared_diffs = _accumulate_squared_diffs(
        F.col("shared_changes"), min_origin, F.col("origin")
    )
    return F.when(
        (first_day >= 0) & (first_day < last_day),
        sum_squared_diffs / (last_day - first_day),
    )


def _accumulate_squared_diffs(initial: Column, start: Column, end: Column) -> Column:
    """Add to ``initial`` the squared day-over-day difference of each day in ``[start, end)`` after the first sale."""

    def add_diff(acc: Column, day: Column) -> Column:
        return acc + (F.get("units", day) - F.get("units", day - 1)) ** 2

    first_day = F.greatest(F.col("first_sale") + 1, start)
    return F.when(
        first_day < end, F.aggregate(F.sequence(first_day, end - 1), initial, add_diff)
    ).otherwise(initial)


def _mean_squared_error(
    days: Column, forecast_fn: Callable[[Column], Column]
) -> Column:
    return arrays.mean_non_null(
        F.transform(days, lambda day: (F.get("units", day) - forecast_fn(day)) ** 2)
    )
