"""Feed activity analytics: best sellers, report volume, upload sessions, corrections and reporting gaps."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandprep.functions.calendar import (
    format_duration,
    microseconds,
    add_duration,
    time_bucket_index,
)
from demandprep.functions.numeric import pct_lift
from demandprep.operators.frames import RangeSum, with_range_sums
from demandprep.operators.intervals import events_to_spans, interval_join, merge_spans
from demandprep.operators.joins import salted_join
from demandprep.operators.ordered import with_dense_rank
from demandprep.operators.reports import REPORT_ORDER, REPORT_DAY_KEY
from demandprep.operators.tables import record
from demandprep.schemas import DAY_KEY, SERIES_KEY
from demandprep.session import saved

# Maps report columns to their names on the correction side of a report-correction pair.
CORRECTION_COLUMN_MAP = {
    "reported_at": "corrected_at",
    "report_id": "correction_id",
    "sales": "corrected_sales",
}
UNITS_DECIMAL_TYPE = "decimal(24, 6)"


def rank_best_sellers(current_df: DataFrame, window_days: int = 7) -> DataFrame:
    """For each current report, sum its series' units over the trailing ``window_days`` and rank them in the store.

    The window uses a range frame over dates, so unreported days need no gap filling. Ranks are dense.
    Units are rounded to six decimals so that floating-point summation order cannot break a tie.
    """
    trailing_window = (
        Window.partitionBy(*SERIES_KEY)
        .orderBy(F.unix_date("date"))
        .rangeBetween(1 - window_days, 0)
    )
    units_col = f"units_{window_days}d"
    totals_df = current_df.select(
        *DAY_KEY,
        F.count("sales").over(trailing_window).cast("int").alias("observed_days"),
        F.round(F.sum("sales").over(trailing_window), 6).alias(units_col),
    )
    return with_dense_rank(totals_df, ["store_id", "date"], units_col, "store_rank")


def compute_trailing_volume(
    feed_df: DataFrame,
    duration: timedelta = timedelta(hours=24),
    seasonal_lag: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """For each distinct report, total its store's ``reports`` and ``units`` over the trailing ``duration``.

    ``usual_reports`` and ``usual_units`` cover the same window ``seasonal_lag`` earlier, and ``change_pct``
    compares the report counts. This pinpoints the report at which a store's volume spiked or dropped.
    Windows exclude their start and include their end. Corrections count as reports, and reports without a
    store are dropped. Units are summed to six decimals, ignoring values with more than 18 integer digits.
    """
    reports_df = saved(
        feed_df.dropna(subset="store_id")
        .select(*REPORT_ORDER, "store_id", "sales")
        .distinct()
    )
    measures = {
        "reports": F.lit(1),
        "units": F.col("sales").try_cast(UNITS_DECIMAL_TYPE),
    }
    range_sums = {
        prefix + name: RangeSum(value, end - microseconds(duration) + 1, end)
        for prefix, end in {"": 0, "usual_": -microseconds(seasonal_lag)}.items()
        for name, value in measures.items()
    }
    change_pct = pct_lift(F.col("reports"), F.col("usual_reports")).alias("change_pct")
    return (
        with_range_sums(reports_df, ["store_id"], "reported_at", range_sums)
        .withColumns(
            {name: F.col(name).cast("double") for name in ("units", "usual_units")}
        )
        .select("report_id", "store_id", "reported_at", *range_sums, change_pct)
    )


def assign_sliding_windows(
    reports_df: DataFrame, duration: timedelta, slide: timedelta
) -> DataFrame:
    """Return one row per report and sliding window ``[window_start, window_end)`` that contains it."""
    window = F.window("reported_at", format_duration(duration), format_duration(slide))
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return reports_df.withColumn("window", window).withColumns(bounds).drop("window")


def upload_sessions(reports_df: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each store's reports and count the distinct reports, items and days per session.

    Consecutive reports in a session are at most ``gap`` apart. ``reports_df`` should be materialized and
    may contain duplicates. Reports without a store are dropped.
    """
    reports_df = reports_df.dropna(subset="store_id").withColumn(
        "slot", time_bucket_index(F.col("reported_at"), gap)
    )
    sessions_df = merge_spans(
        events_to_spans(reports_df, ["store_id"], "reported_at"), ["store_id"], gap
    )
    sessions_df = sessions_df.toDF("store_id", "session_start", "session_end")
    return (
        salted_join(
            reports_df,
            explode_session_slots(sessions_df, gap),
            ["store_id", "slot"],
            "inner",
            spread_by="report_id",
        )
        .groupBy(*sessions_df.columns)
        .agg(
            F.count_distinct("report_id").alias("reports"),
            F.count_distinct("item_id").alias("item_count"),
            F.count_distinct("d").alias("day_count"),
        )
    )


def explode_session_slots(sessions_df: DataFrame, gap: timedelta) -> DataFrame:
    """Explode each session into one row per time bucket (``slot``) it overlaps. Slots are unique per store."""
    first_slot, last_slot = (
        time_bucket_index(F.col(bound), gap)
        for bound in ("session_start", "session_end")
    )
    return sessions_df.withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))


def is_correction(max_delay: timedelta) -> Column:
    """Check whether the correction columns (see `CORRECTION_COLUMN_MAP`) hold a later report within ``max_delay``."""
    is_later = F.struct(*REPORT_ORDER) < record(
        **{name: F.col(CORRECTION_COLUMN_MAP[name]) for name in REPORT_ORDER}
    )
    return is_later & (
        F.col("corrected_at") <= add_duration(F.col("reported_at"), max_delay)
    )


def find_correction_pairs(
    reports_df: DataFrame, other_df: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Find distinct report-correction pairs for the same series and day, with one side from each DataFrame."""
    reported_at = F.col("reported_at")
    report = F.struct(*CORRECTION_COLUMN_MAP)
    interval_columns = {
        "since": add_duration(reported_at, -max_delay),
        "until": add_duration(reported_at, max_delay),
        "one": report,
    }
    candidates_df = interval_join(
        reports_df.withColumns(interval_columns).select(
            *REPORT_DAY_KEY, *interval_columns
        ),
        other_df.select(*REPORT_DAY_KEY, reported_at, report.alias("other")),
        REPORT_DAY_KEY,
        ("since", "until"),
        ("reported_at", "reported_at"),
        bin_width=2 * microseconds(max_delay),
    )
    earlier = F.least("one", "other")
    later = F.greatest("one", "other")
    pairs_df = candidates_df.select(
        *REPORT_DAY_KEY,
        *(earlier[name].alias(name) for name in CORRECTION_COLUMN_MAP),
        *(
            later[name].alias(correction_name)
            for name, correction_name in CORRECTION_COLUMN_MAP.items()
        ),
    )
    return pairs_df.filter(is_correction(max_delay)).distinct()


def find_reporting_gaps(
    series_df: DataFrame, feed_start: Column, feed_end: Column, max_gap: timedelta
) -> DataFrame:
    """Find periods between the feed's start and end in which a series had no report for more than ``max_gap``.

    Each series needs a ``spans`` array: the sorted output of `merge_spans` with the same ``max_gap``.
    ``resumed_at`` is null for a gap that is still open at the end of the feed.
    """
    gaps = F.zip_with(
        F.array_prepend("spans.last_at", feed_start),
        "spans.first_at",
        lambda start, end: record(
            silent_since=start, alert_at=add_duration(start, max_gap), resumed_at=end
        ),
    )
    is_overdue = F.col("alert_at") < F.coalesce("resumed_at", feed_end)
    return series_df.select(*SERIES_KEY, F.inline(gaps)).filter(is_overdue)
