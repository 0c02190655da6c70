"""Event-time streaming jobs: sliding-window report rates, upload sessions and corrections."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandprep.functions.calendar import (
    microseconds,
    add_duration,
    time_bucket_index,
    utc_date,
)
from demandprep.operators import activity
from demandprep.operators.intervals import events_to_spans, interval_join, merge_spans
from demandprep.operators.reports import REPORT_ORDER, REPORT_DAY_KEY
from demandprep.operators.tables import union_with_label
from demandprep.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, build_schema
from demandprep.session import checkpointed, saved
from demandprep.settings import FeedSettings
from demandprep.sources.storage import Location
from demandprep.sources.versioned import SoftDeleteTable, VersionedTable
from demandprep.streaming.event_time import (
    ProcessedReportLog,
    demultiplex_batch,
    multiplex_streams,
    deduplicate_within_watermark,
    skip_idle_batches,
)
from demandprep.streaming.jobs import StreamJob

# Spark adds intervals in the session time zone, where a DST change can move the clock forward by this much.
DST_MARGIN = timedelta(hours=2)

REPORT_RATES = build_schema(
    store_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    reports=BIGINT,
    empty_reports=BIGINT,
    reports_per_hour=DOUBLE,
    late_arrivals=BIGINT,
)
SESSIONS = build_schema(
    store_id=STRING,
    session_start=TIMESTAMP,
    session_end=TIMESTAMP,
    reports=BIGINT,
    item_count=BIGINT,
    day_count=BIGINT,
)
CORRECTIONS = build_schema(
    report_id=BIGINT,
    correction_id=BIGINT,
    item_id=STRING,
    store_id=STRING,
    d=STRING,
    reported_at=TIMESTAMP,
    corrected_at=TIMESTAMP,
    sales=DOUBLE,
    corrected_sales=DOUBLE,
    sales_change=DOUBLE,
)


def report_rates(
    feed: DataFrame, folder: Location, settings: FeedSettings = FeedSettings()
) -> StreamJob:
    """Count each store's distinct reports, and those with null sales, in sliding windows.

    State holds only the IDs from the last ``late_after``. Older reports are deduplicated against the report
    log, and count toward both their windows' totals and ``late_arrivals``, the only batch-dependent column.
    """
    reports = feed.dropna(subset="store_id").select(*REPORT_ORDER, "store_id", "sales")
    report_log = ProcessedReportLog(folder, reports.schema)
    table = VersionedTable(
        folder / "rates", REPORT_RATES, ["store_id", "window_start"], "window_start"
    )
    count_cols = {"reports": F.lit(1), "empty_reports": F.isnull("sales").cast("int")}

    def aggregate_rates(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.keys, "window_end").agg(
            *(F.sum(name).alias(name) for name in (*count_cols, "late_arrivals")),
            (F.sum("reports") / (settings.rate_window / timedelta(hours=1))).alias(
                "reports_per_hour"
            ),
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        arrivals_df, deduplicated_df = demultiplex_batch(batch_df)
        on_time_df = deduplicated_df.filter(
            ~report_log.is_late(version, settings.late_after)
        )
        late_df = report_log.late_news(arrivals_df, version, settings.late_after)
        new_df = union_with_label(
            "late_arrivals", {0: on_time_df, 1: late_df}
        ).withColumns(count_cols)
        windowed_df = activity.assign_sliding_windows(
            new_df, settings.rate_window, settings.rate_slide
        )
        table.accumulate(windowed_df, aggregate_rates, version)
        report_log.record(arrivals_df, version)

    stream = multiplex_streams(
        reports, deduplicate_within_watermark(reports, settings.late_after)
    )
    return StreamJob(
        folder,
        stream,
        skip_idle_batches(process_batch, table, report_log.table),
        table,
        "append",
    )


def upload_sessions(
    feed: DataFrame, folder: Location, settings: FeedSettings = FeedSettings()
) -> StreamJob:
    """Maintain each store's upload sessions, including open ones, replacing those that grow or merge.

    Spark's streaming session windows are emitted only once closed and are never updated. This job is stateless
    instead: it finds the stored sessions within the session gap of a batch and recomputes them from the report log.
    """
    gap = settings.session_gap
    reports = feed.dropna(subset="store_id").select(*REPORT_ORDER, *REPORT_DAY_KEY)
    reports = reports.withColumn("slot", time_bucket_index(F.col("reported_at"), gap))
    report_log = ProcessedReportLog(folder, reports.schema)
    table = SoftDeleteTable(
        folder / "sessions", SESSIONS, ["store_id", "session_start"]
    )

    def find_affected_sessions(batch_df: DataFrame) -> DataFrame:
        spans_df = merge_spans(
            events_to_spans(batch_df, ["store_id"], "reported_at"), ["store_id"], gap
        )
        padded = {
            "first_at": add_duration(F.col("first_at"), -gap),
            "last_at": add_duration(F.col("last_at"), gap),
        }
        stored_df = table.lookup(batch_df.select("store_id").distinct())
        bounds = ("session_start", "session_end")
        overlapping_df = interval_join(
            stored_df, spans_df.withColumns(padded), ["store_id"], bounds, tuple(padded)
        )
        return checkpointed(overlapping_df.select(*SESSIONS.names).distinct())

    def get_session_reports(sessions_df: DataFrame) -> DataFrame:
        slot_start = F.timestamp_micros(F.col("slot") * microseconds(gap))
        dates = F.explode(
            F.sequence(utc_date(slot_start), utc_date(add_duration(slot_start, gap)))
        )
        slots_df = activity.explode_session_slots(sessions_df, gap)
        return report_log.find(
            slots_df.select("store_id", "slot", dates.alias("report_date"))
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        if table.version() is None:
            table.commit(activity.upload_sessions(batch_df, gap), version)
        else:
            old_df = find_affected_sessions(batch_df)
            new_df = activity.upload_sessions(
                saved(get_session_reports(old_df)).unionByName(batch_df), gap
            )
            table.replace(old_df, new_df, version)
        report_log.record(batch_df, version)

    return StreamJob(
        folder,
        reports,
        skip_idle_batches(process_batch, table, report_log.table),
        table,
        "append",
    )


def report_corrections(
    feed: DataFrame, folder: Location, settings: FeedSettings = FeedSettings()
) -> StreamJob:
    """Append each (report, correction) pair in the batch where the second of the two arrives.

    The stream-stream self-join retains just enough state to find all matches of an on-time report. Late
    reports are matched against the surrounding days of the report log.
    """
    max_lag = settings.correction_within
    reports = feed.dropna(subset=REPORT_DAY_KEY).select(
        *REPORT_DAY_KEY, *activity.CORRECTION_COLUMN_MAP
    )
    report_log = ProcessedReportLog(folder, reports.schema)
    table = VersionedTable(folder / "corrections", CORRECTIONS)

    def find_late_pairs(late_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
        report_date = utc_date(F.col("reported_at"))
        lag_days = math.ceil(max_lag / timedelta(1))
        search_dates = F.explode(
            F.sequence(report_date - lag_days, report_date + lag_days)
        ).alias("report_date")
        candidates_df = report_log.find(
            late_df.select(*REPORT_DAY_KEY, search_dates)
        ).unionByName(arrivals_df)
        return activity.find_correction_pairs(
            candidates_df.distinct(), late_df, max_lag
        )

    def process_batch(batch_df: DataFrame, version: int) -> None:
        arrivals_df, pairs_df = demultiplex_batch(batch_df)
        late_df = report_log.late_news(arrivals_df, version, settings.late_after)
        if not late_df.isEmpty():
            pairs_df = pairs_df.unionByName(
                find_late_pairs(late_df, arrivals_df)
            ).distinct()
        table.commit(
            pairs_df.withColumn(
                "sales_change", F.col("corrected_sales") - F.col("sales")
            ),
            version,
        )
        report_log.record(arrivals_df, version)

    deduplicated = deduplicate_within_watermark(reports, settings.late_after + max_lag)
    reported_at = F.col("reported_at")
    # Spark derives state retention from this time range; it cannot infer it from the exact join condition.
    in_range = F.col("corrected_at").between(
        reported_at, reported_at + F.lit(max_lag + DST_MARGIN)
    )
    joined = deduplicated.join(
        deduplicated.withColumnsRenamed(activity.CORRECTION_COLUMN_MAP), REPORT_DAY_KEY
    )
    stream = multiplex_streams(
        reports, joined.filter(in_range & activity.is_correction(max_lag))
    )
    return StreamJob(
        folder,
        stream,
        skip_idle_batches(process_batch, table, report_log.table),
        table,
        "append",
    )
