"""Alerts for series that stop reporting.

A silent series produces no event that could trigger its alert, and scanning every series in every batch would
cost far more than the batch itself. Each reporting series therefore keeps an event-time timeout in keyed state,
which fires once its silence limit has passed. When a series times out or receives a report, its alerts are
recomputed from its stored activity spans, which may also close, split or retract earlier alerts.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType

from demandprep.functions.calendar import format_duration, microseconds
from demandprep.operators.activity import find_reporting_gaps
from demandprep.operators.days import DayAxis
from demandprep.operators.intervals import events_to_spans, merge_spans
from demandprep.operators.joins import distinct_series, join_calendar, join_series
from demandprep.schemas import SELECTION, SERIES_KEY, STRING, TIMESTAMP, build_schema
from demandprep.session import checkpointed
from demandprep.settings import FeedSettings
from demandprep.sources.inputs import RawInputs
from demandprep.sources.storage import Location
from demandprep.sources.versioned import SoftDeleteTable, VersionedTable
from demandprep.streaming.event_time import (
    EventTimeTracker,
    EventTimeRange,
    demultiplex_batch,
    multiplex_streams,
    skip_idle_batches,
)
from demandprep.streaming.jobs import StreamJob

# Extra watermark delay beyond the silence limit, so a report whose timeout has yet to fire is never dropped.
MARGIN_MS = 1000

SPANS = ArrayType(build_schema(first_at=TIMESTAMP, last_at=TIMESTAMP))
ACTIVITY = build_schema(item_id=STRING, store_id=STRING, spans=SPANS)
ALERTS = build_schema(
    item_id=STRING,
    store_id=STRING,
    silent_since=TIMESTAMP,
    alert_at=TIMESTAMP,
    resumed_at=TIMESTAMP,
)


def silent_series(
    feed: DataFrame,
    inputs: RawInputs,
    folder: Location,
    settings: FeedSettings = FeedSettings(),
) -> StreamJob:
    """Maintain one alert per gap in which a known series had no valid report for more than ``silence_limit``.

    Known series are those in the sales history when the job first starts.
    """
    silence_limit = settings.silence_limit
    time_tracker = EventTimeTracker(folder / "clock")
    alerts_table = SoftDeleteTable(
        folder / "alerts", ALERTS, [*SERIES_KEY, "silent_since"]
    )
    activity_table = VersionedTable(folder / "activity", ACTIVITY, SERIES_KEY)
    activity_table.load(inputs.sales.series().withColumn("spans", F.array()))

    def process_batch(batch_df: DataFrame, version: int) -> None:
        arrivals_df, timed_out_df = demultiplex_batch(batch_df)
        previous = time_tracker.before(version)
        current = time_tracker.advance(arrivals_df, version)
        if _needs_full_refresh(previous, current, silence_limit):
            stored_df = activity_table.read()
            old_alerts_df = alerts_table.read()
        else:
            affected_keys = checkpointed(
                distinct_series(timed_out_df.union(arrivals_df.select(*SERIES_KEY)))
            )
            stored_df = activity_table.lookup(affected_keys)
            old_alerts_df = alerts_table.lookup(affected_keys)
        series_df = checkpointed(
            _merge_report_spans(checkpointed(stored_df), arrivals_df, silence_limit)
        )
        start, end = (F.timestamp_micros(F.lit(micros)) for micros in current)
        alerts_table.replace(
            old_alerts_df,
            find_reporting_gaps(series_df, start, end, silence_limit),
            version,
        )
        activity_table.commit(series_df.where("spans != stored_spans"), version)

    # Null the series key of reports for unknown days: they are not activity, but still advance event time.
    dated_df = join_calendar(feed, DayAxis.of(inputs.calendar), "date")
    key_cols = (
        F.when(F.isnotnull("date"), F.col(name)).alias(name) for name in SERIES_KEY
    )
    events_df = dated_df.select(*key_cols, "reported_at")
    stream = multiplex_streams(
        events_df, _detect_series_timeouts(events_df, silence_limit)
    )
    return StreamJob(
        folder,
        stream,
        skip_idle_batches(process_batch, alerts_table, activity_table),
        alerts_table,
        "append",
    )


def _merge_report_spans(
    stored_df: DataFrame, reports_df: DataFrame, silence_limit: timedelta
) -> DataFrame:
    """Merge the reports into each stored series' ``spans``, keeping the previous value as ``stored_spans``."""
    new_spans_df = events_to_spans(reports_df.dropna(), SERIES_KEY, "reported_at")
    merged_df = merge_spans(
        stored_df.select(*SERIES_KEY, F.inline("spans")).union(new_spans_df),
        SERIES_KEY,
        silence_limit,
    )
    sorted_spans = F.sort_array(F.collect_list(F.struct("first_at", "last_at"))).alias(
        "spans"
    )
    series_spans_df = merged_df.groupBy(*SERIES_KEY).agg(sorted_spans)
    series_df = join_series(
        stored_df.withColumnRenamed("spans", "stored_spans"), series_spans_df
    )
    return series_df.withColumn("spans", F.coalesce("spans", "stored_spans"))


def _needs_full_refresh(
    previous: EventTimeRange | None, current: EventTimeRange, silence_limit: timedelta
) -> bool:
    """Return whether the event-time range changed in one of the rare ways that timeouts cannot detect.

    This happens when the range is new or its start moves earlier, when series that never reported become
    overdue, or when its end advances within the same millisecond, which is below the timeout resolution.
    """
    if previous is None or previous.start != current.start:
        return True
    crossed_first_deadline = (
        previous.end <= current.start + microseconds(silence_limit) < current.end
    )
    return crossed_first_deadline or (
        previous.end < current.end and previous.end // 1000 == current.end // 1000
    )


def _detect_series_timeouts(
    events_df: DataFrame, silence_limit: timedelta
) -> DataFrame:
    """Return a stream of the series whose latest report has just become older than ``silence_limit``.

    A series holds state only from a report until its timeout. Each task pre-aggregates to the latest report
    per series, so a high-volume series does not become a hot key.
    """

    def get_latest_events(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(SERIES_KEY, use_threads=False)
            latest = grouped.aggregate([("reported_at", "max")])
            yield from latest.rename_columns(batch.schema.names).to_batches()

    def update_timeout(
        key: tuple, pdf_iter: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        deadline_ms = max(
            [
                *(state.getOption or ()),
                *(int(pdf["due"].max()) for pdf in pdf_iter if len(pdf)),
            ]
        )
        watermark_ms = state.getCurrentWatermarkMs()
        if deadline_ms < watermark_ms:
            state.remove()
        else:
            # A timeout fires only once the watermark exceeds it. This fires both at and after the deadline.
            state.update((deadline_ms,))
            state.setTimeoutTimestamp(max(deadline_ms - 1, watermark_ms, 1))
        if deadline_ms <= watermark_ms:
            yield pd.DataFrame([key], columns=SERIES_KEY)

    return (
        events_df.mapInArrow(get_latest_events, events_df.schema)
        .withWatermark(
            "reported_at",
            format_duration(silence_limit + timedelta(milliseconds=MARGIN_MS)),
        )
        .withColumn("due", F.unix_millis("reported_at") - MARGIN_MS)
        .groupBy(*SERIES_KEY)
        .applyInPandasWithState(
            update_timeout,
            SELECTION,
            "due long",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
