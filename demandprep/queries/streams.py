"""Streaming jobs that run until all available input has been processed.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint and processes only new data.
"""

from pyspark.sql import DataFrame, SparkSession

from demandprep import schemas
from demandprep.queries.common import get_output_location
from demandprep.sources.inputs import ParquetInputs
from demandprep.sources.storage import Location
from demandprep.streaming import activity, prices, reports, silence, views
from demandprep.streaming.jobs import read_parquet_stream


def stream_enrich_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate incoming reports and add calendar flags and prices; return accepted and quarantined rows."""
    tables = ParquetInputs(spark, data_dir)
    folder = get_output_location(spark, output_dir) / "enrich_feed"
    accepted_df = reports.enrich_feed(
        _read_feed_stream(tables), tables, folder
    ).catch_up()
    return accepted_df.unionByName(reports.get_report_quarantine_table(folder).read())


def stream_current_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest reported sales per series and day as reports and corrections arrive."""
    folder = get_output_location(spark, output_dir) / "current_sales"
    return reports.latest_sales(
        _read_feed_stream(ParquetInputs(spark, data_dir)), folder
    ).catch_up()


def stream_price_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest price per series and week as price files arrive."""
    source = Location(spark, ParquetInputs(spark, data_dir).path("price_files"))
    folder = get_output_location(spark, output_dir) / "price_stream"
    job = prices.latest_prices(
        read_parquet_stream(source, schemas.RECEIVED_FILES), folder
    )
    return job.catch_up().drop("line_no")


def stream_store_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each store's daily totals and reporting completeness; corrections replace earlier values."""
    tables = ParquetInputs(spark, data_dir)
    folder = get_output_location(spark, output_dir) / "daily_totals"
    return views.store_daily_totals(
        _read_feed_stream(tables), tables, folder
    ).catch_up()


def stream_series_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each series' mean, standard deviation and demand type over its history and new reports."""
    tables = ParquetInputs(spark, data_dir)
    folder = get_output_location(spark, output_dir) / "live_stats"
    return (
        views.series_stats(_read_feed_stream(tables), tables, folder)
        .catch_up()
        .drop("moments")
    )


def stream_lag_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain lags and rolling means for newly reported days, and update them when late data arrives."""
    tables = ParquetInputs(spark, data_dir)
    folder = get_output_location(spark, output_dir) / "live_lags"
    return views.lag_features(_read_feed_stream(tables), tables, folder).catch_up()


def stream_outlier_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert for each report whose sales exceed the series' historical upper fence."""
    tables = ParquetInputs(spark, data_dir)
    folder = get_output_location(spark, output_dir) / "outlier_alerts"
    return reports.outlier_alerts(_read_feed_stream(tables), tables, folder).catch_up()


def stream_report_lateness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count late reports per store and day, and those delayed beyond the gap-fill limit."""
    tables = ParquetInputs(spark, data_dir)
    folder = get_output_location(spark, output_dir) / "report_lateness"
    job = reports.report_lateness(_read_feed_stream(tables), tables.calendar, folder)
    return job.catch_up().drop("total_delay_days")


def stream_report_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count reports per store in 24-hour windows sliding every six hours, evicting expired state."""
    folder = get_output_location(spark, output_dir) / "report_rates"
    return (
        activity.report_rates(_read_feed_stream(ParquetInputs(spark, data_dir)), folder)
        .catch_up()
        .drop("late_arrivals")
    )


def stream_silent_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert when a series has no reports for over three days, and close it on the next report."""
    tables = ParquetInputs(spark, data_dir)
    folder = get_output_location(spark, output_dir) / "silent_series"
    return silence.silent_series(_read_feed_stream(tables), tables, folder).catch_up()


def stream_upload_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each store's reports with a 30-minute inactivity gap, and summarize each upload session."""
    folder = get_output_location(spark, output_dir) / "upload_sessions"
    return activity.upload_sessions(
        _read_feed_stream(ParquetInputs(spark, data_dir)), folder
    ).catch_up()


def stream_report_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each report to all corrections for the same series and day reported within three days."""
    folder = get_output_location(spark, output_dir) / "report_corrections"
    return activity.report_corrections(
        _read_feed_stream(ParquetInputs(spark, data_dir)), folder
    ).catch_up()


def _read_feed_stream(tables: ParquetInputs) -> DataFrame:
    return read_parquet_stream(
        Location(tables.spark, tables.path("sales_feed")), schemas.FEED
    )
