"""Exploratory analysis of the raw data, without forward filling or outlier capping."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from demandprep.operators import distributions, exploration, prices
from demandprep.plans.report import write_exploration_report
from demandprep.queries.common import get_output_location, load_raw_histories, raw_sales
from demandprep.sources.inputs import ParquetInputs


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploration report tables in one run and return the headline metrics."""
    return write_exploration_report(
        ParquetInputs(spark, data_dir), get_output_location(spark, output_dir)
    )


def missing_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of missing sales and prices in the daily table."""
    return exploration.missing_share(load_raw_histories(spark, data_dir))


def zero_share_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of daily rows with zero sales, per store and overall."""
    return exploration.compute_zero_share(_cells(spark, data_dir), "store_id")


def sales_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of positive daily sales with 50 equal-width bins."""
    return distributions.compute_histogram(
        distributions.count_positive_values(_cells(spark, data_dir))
    )


def log_sales_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of positive daily sales after one and two log transforms, to show tail heaviness."""
    return distributions.compute_log_histograms(
        distributions.count_positive_values(_cells(spark, data_dir))
    )


def mean_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily sales by month of year to show yearly seasonality."""
    return exploration.mean_sales_by_group(_load_daily_totals(spark, data_dir), "month")


def mean_by_wday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean daily sales by day of week (1 = Saturday) to show weekly seasonality."""
    return exploration.mean_sales_by_group(_load_daily_totals(spark, data_dir), "wday")


def month_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean daily sales by category and month."""
    totals_df = _load_daily_totals(spark, data_dir, "cat_id")
    return exploration.pivot_mean_sales(
        totals_df, "cat_id", "month", exploration.MONTHS
    )


def compare_months(
    spark: SparkSession, data_dir: str, months: Sequence[int] = (8, 10, 11, 12)
) -> DataFrame:
    """Compute mean daily sales per category for ``months``, pruning the other months' day columns."""
    inputs = ParquetInputs(spark, data_dir)
    daily_df = inputs.sales.melt(
        only=[day.label for day in inputs.days if day.date.month in months]
    )
    return exploration.mean_sales_by_group(
        exploration.aggregate_daily_totals(daily_df, inputs.days, ["cat_id"]),
        "month",
        "cat_id",
    )


def wday_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean daily sales by category and day of week."""
    totals_df = _load_daily_totals(spark, data_dir, "cat_id")
    return exploration.pivot_mean_sales(totals_df, "cat_id", "wday", exploration.WDAYS)


def weekend_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's sales lift on weekends relative to weekdays."""
    return exploration.weekend_lift(
        _load_daily_totals(spark, data_dir, "cat_id"), "cat_id"
    )


def event_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calendar events by mean daily sales on event days."""
    return exploration.event_ranking(_load_daily_totals(spark, data_dir))


def snap_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's sales lift on SNAP (food benefit) days relative to other days."""
    return exploration.snap_lift(_load_daily_totals(spark, data_dir, "state_id"))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily mean sell price across all series."""
    inputs = ParquetInputs(spark, data_dir)
    return prices.compute_series_price_trend(
        inputs.prices, inputs.sales.series(), inputs.days
    )


def hierarchy_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly units and revenue at every level of the store and product hierarchies."""
    return exploration.aggregate_weekly_by_hierarchy(
        load_raw_histories(spark, data_dir)
    )


def approx_sales_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate percentiles of positive daily sales per store."""
    return distributions.approx_sales_quantiles(
        _cells(spark, data_dir), "store_id", percentiles
    )


def approx_selling_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count of items sold in each state, per month and per year."""
    return distributions.approx_count_selling_items(
        raw_sales(spark, data_dir), "state_id"
    )


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetInputs(spark, data_dir).sales.melt()


def _load_daily_totals(
    spark: SparkSession, data_dir: str, *group_cols: str
) -> DataFrame:
    inputs = ParquetInputs(spark, data_dir)
    return exploration.aggregate_daily_totals(
        inputs.sales.melt(), inputs.days, group_cols
    )
