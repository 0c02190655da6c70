"""Process store reports: late-arriving, duplicate and corrected records of a series' sales on one day.

A report is valid if both its series and its day are known. The current report for a series and day is the
latest valid one, with ties broken by the highest ID. It overwrites that day's sales, even with null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.operators.days import DayAxis
from demandprep.operators.features import FLAG_INPUT_COLUMNS, calendar_flags
from demandprep.operators.histories import BY_DAY_SUFFIX, SALES, Histories
from demandprep.operators.joins import join_calendar, join_series, salted_join
from demandprep.operators.prices import join_weeks
from demandprep.operators.tables import get_latest_per_key
from demandprep.schemas import CURRENT_REPORTS, DAY_KEY, SERIES_KEY

STATUS_OK = "ok"
REPORT_ORDER = ["reported_at", "report_id"]
REPORT_DAY_KEY = [*SERIES_KEY, "d"]


def join_reports_to_series(
    feed: DataFrame, series: DataFrame, how: str = "left"
) -> DataFrame:
    """Join individual reports to their series, salting the join to spread hot keys across tasks."""
    return salted_join(feed, series, SERIES_KEY, how, spread_by="report_id")


def with_status(
    feed: DataFrame, series: DataFrame, days: DayAxis, *calendar_cols: str
) -> DataFrame:
    """Add ``status``, which is either ``ok`` or the reason the report is invalid.

    Also adds the report's ``date``, any ``calendar_cols`` and the columns of ``series``.
    """
    joined_df = join_reports_to_series(feed, series.withColumn("known", F.lit(True)))
    dated_df = join_calendar(joined_df, days.whole_calendar(), "date", *calendar_cols)
    has_null_key = F.greatest(*(F.isnull(name) for name in REPORT_DAY_KEY))
    status = (
        F.when(has_null_key, "null_key")
        .when(F.isnull("date"), "unknown_day")
        .when(F.isnull("known"), "unknown_series")
        .otherwise(STATUS_OK)
    )
    return dated_df.withColumn("status", status).drop("known")


def get_invalid_reports(feed: DataFrame, series: DataFrame, days: DayAxis) -> DataFrame:
    """Return the distinct invalid reports with their ``status``."""
    status_df = with_status(feed, series.select(*SERIES_KEY), days)
    return (
        status_df.filter(F.col("status") != STATUS_OK)
        .select(*feed.columns, "status")
        .distinct()
    )


def enrich_reports(
    feed: DataFrame, priced_series: DataFrame, days: DayAxis
) -> DataFrame:
    """Add ``status`` to all reports, and the date, calendar flags and raw weekly price to valid ones.

    ``priced_series`` holds every series' ``state_id`` and ``weekly_prices`` for the whole calendar.
    """
    status_df = with_status(feed, priced_series, days, "wm_yr_wk", *FLAG_INPUT_COLUMNS)
    new_cols = {
        "date": F.col("date"),
        **calendar_flags(),
        "sell_price": F.get("weekly_prices", "week_no"),
    }
    is_valid = F.col("status") == STATUS_OK
    return join_weeks(status_df, days.whole_calendar(), how="left").select(
        *feed.columns,
        "status",
        *(F.when(is_valid, value).alias(name) for name, value in new_cols.items()),
    )


def get_latest_reports(feed: DataFrame, days: DayAxis) -> DataFrame:
    """Return the latest report per series key and calendar day, including reports for unknown series."""
    dated_df = join_calendar(feed, days.whole_calendar(), "date", how="inner")
    return get_latest_per_key(
        dated_df.select(*CURRENT_REPORTS.names), DAY_KEY, REPORT_ORDER
    )


def current_reports(feed: DataFrame, series: DataFrame, days: DayAxis) -> DataFrame:
    """Return the current report for each series and calendar day that has one.

    Reports are deduplicated to one per series and day before the join, so the join has no hot keys.
    """
    return join_series(
        get_latest_reports(feed, days), series.select(*SERIES_KEY), "left_semi"
    )


def corrected_sales(reports: Column) -> Column:
    """Return the sales array, overwritten with reported sales wherever ``reports`` has a non-null element."""
    return F.zip_with(
        SALES,
        reports,
        lambda sales, report: F.when(report.isNull(), sales).otherwise(report["sales"]),
    )


def with_reports(raw: Histories, current_df: DataFrame) -> Histories:
    """Overwrite sales on reported days and add ``report_by_day``, which is null on all other days."""
    reported = raw.with_rows("report", current_df, ["sales"])
    return reported.with_columns(
        {SALES: corrected_sales(F.col("report" + BY_DAY_SUFFIX))}
    )


def apply_reports(raw: Histories, current_df: DataFrame) -> Histories:
    """Overwrite sales on reported days, ignoring reports outside the histories' date range."""
    return with_reports(raw, current_df).transform(
        lambda df: df.drop("report" + BY_DAY_SUFFIX)
    )


def pivot_reports_to_wide(
    current_df: DataFrame, series: DataFrame, days: DayAxis
) -> DataFrame:
    """Pivot reports into a sales matrix of all ``series`` over ``days``, with null for unreported days."""
    reported = Histories(series, days).with_rows("report", current_df, ["sales"])
    day_exprs = (
        f"report{BY_DAY_SUFFIX}[{i}].sales AS `{label}`"
        for i, label in enumerate(days.labels)
    )
    return reported.frame.selectExpr(*series.columns, *day_exprs)
