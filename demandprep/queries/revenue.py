"""Queries for store revenue, best sellers and sales lost to stock-outs."""

from pyspark.sql import DataFrame, SparkSession

from demandprep.operators import activity, reports, revenue
from demandprep.operators.days import DayAxis
from demandprep.sources.inputs import ParquetInputs
from demandprep.sources.received import PRICE_FILES


def report_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each report's revenue at the price known as of report time, and add the latest known price."""
    tables = ParquetInputs(spark, data_dir)
    days = DayAxis.of(tables.calendar)
    accepted_prices = PRICE_FILES.accepted(tables.price_files)
    return revenue.join_report_prices(
        tables.feed, tables.sales.series(), days, tables.prices, accepted_prices
    )


def lost_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely stock-outs (at least four weeks of zero sales) and estimate lost revenue at each price."""
    tables = ParquetInputs(spark, data_dir)
    return revenue.estimate_lost_sales(tables.histories(), tables.prices)


def zero_run_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify long zero-sales runs by cause: stock-out, unlisted, no demand or price rise."""
    tables = ParquetInputs(spark, data_dir)
    return revenue.classify_zero_runs(tables.histories(), tables.prices)


def best_seller_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items per store and day by units reported over the trailing seven days."""
    tables = ParquetInputs(spark, data_dir)
    latest_reports = reports.current_reports(
        tables.feed, tables.sales.series(), DayAxis.of(tables.calendar)
    )
    return activity.rank_best_sellers(latest_reports)


def report_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each report, compare the store's trailing 24-hour volume with the same window a week earlier."""
    return activity.compute_trailing_volume(ParquetInputs(spark, data_dir).feed)
