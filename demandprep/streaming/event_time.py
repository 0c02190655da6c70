"""Event-time tracking and late-data handling that keep streaming state bounded without losing rows.

A watermark lets Spark evict old state, but also makes it drop late rows. A job therefore uses
`multiplex_streams` to carry the raw input alongside its stateful operator's output. On-time rows are handled
from state alone. Late rows are reconciled against stored tables, so results never depend on arrival order.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from demandprep.functions.calendar import format_duration, microseconds, utc_date
from demandprep.operators.reports import REPORT_ORDER
from demandprep.schemas import DATE, build_schema
from demandprep.session import checkpointed, run_concurrently, create_small_df
from demandprep.sources.storage import Location
from demandprep.sources.versioned import SoftDeleteTable, VersionedTable
from demandprep.streaming.jobs import StreamJob, deduplicate_stream

BatchHandler = Callable[[DataFrame, int], None]


def multiplex_streams(arrivals_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Union two streams into one whose batches can be split again with `demultiplex_batch`."""
    nested_df = arrivals_df.select(F.struct("*").alias("arrival"))
    return nested_df.unionByName(
        results_df.select(F.struct("*").alias("result")), allowMissingColumns=True
    )


def demultiplex_batch(batch_df: DataFrame) -> list[DataFrame]:
    """Split a batch from `multiplex_streams` into its raw arrivals and its operator results."""
    return [
        batch_df.dropna(subset=column).select(f"{column}.*")
        for column in ("arrival", "result")
    ]


def skip_idle_batches(
    handler: BatchHandler, *tables: VersionedTable | SoftDeleteTable
) -> BatchHandler:
    """Wrap ``handler`` to skip empty, watermark-only batches and those already committed to all ``tables``."""

    def wrapper(batch_df: DataFrame, version: int) -> None:
        if batch_df.isEmpty():
            for table in tables:
                table.commit(
                    create_small_df(batch_df.sparkSession, [], table.schema), version
                )
        elif not all(table.has(version) for table in tables):
            handler(batch_df, version)

    return wrapper


def deduplicate_within_watermark(reports: DataFrame, delay: timedelta) -> DataFrame:
    """Deduplicate reports, dropping those more than ``delay`` late. State is retained for ``delay``."""
    return deduplicate_stream(
        reports.withWatermark("reported_at", format_duration(delay)), *REPORT_ORDER
    )


def build_deduplicated_job(
    reports: DataFrame,
    folder: Location,
    handler: BatchHandler,
    tables: Sequence[VersionedTable],
    delay: timedelta,
) -> StreamJob:
    """Build a job that passes each distinct report to ``handler`` once, however late it or a duplicate arrives.

    ``handler`` must commit to all ``tables``; the first is the result table. State holds the IDs from the latest
    batch and the ``delay`` before it. Only older reports are looked up in a `ProcessedReportLog`.
    """
    report_log = ProcessedReportLog(folder, reports.select(*REPORT_ORDER).schema)

    def process_new_reports(batch_df: DataFrame, version: int) -> None:
        arrivals_df, deduplicated_df = demultiplex_batch(batch_df)
        late_df = report_log.late_news(arrivals_df, version, delay)
        new_df = deduplicated_df.filter(
            ~report_log.is_late(version, delay)
        ).unionByName(late_df)
        record_batch = partial(report_log.record, new_df.select(*REPORT_ORDER), version)
        if late_df.isEmpty():
            run_concurrently(
                folder.spark, partial(handler, new_df, version), record_batch
            )
        else:
            handler(new_df, version)
            record_batch()

    stream = multiplex_streams(reports, deduplicate_within_watermark(reports, delay))
    process_batch = skip_idle_batches(process_new_reports, *tables, report_log.table)
    return StreamJob(
        folder, stream, process_batch, tables[0], "append", idle_batches=False
    )


class EventTimeRange(NamedTuple):
    """The minimum and maximum ``reported_at`` seen so far, in microseconds since the Unix epoch."""

    start: int
    end: int


@dataclass(frozen=True)
class EventTimeTracker:
    """Persists the event-time range after each batch, so a replayed batch starts from the same range."""

    folder: Location

    def before(self, version: int) -> EventTimeRange | None:
        """Return the event-time range before batch ``version``, or None if no rows had arrived yet."""
        paths = (
            self.folder / f"v{prior_version}"
            for prior_version in reversed(range(1, version))
        )
        return next(
            (
                EventTimeRange(*json.loads(path.read_text()))
                for path in paths
                if path.exists()
            ),
            None,
        )

    def advance(self, arrivals_df: DataFrame, version: int) -> EventTimeRange | None:
        """Persist and return the event-time range after a batch."""
        event_time = F.unix_micros("reported_at")
        bounds = arrivals_df.agg(F.min(event_time), F.max(event_time)).first()
        timestamps = {*bounds, *(self.before(version) or ())} - {None}
        if not timestamps:
            return None
        time_range = EventTimeRange(min(timestamps), max(timestamps))
        (self.folder / f"v{version}").write_text(json.dumps(time_range))
        return time_range


@dataclass(frozen=True)
class ProcessedReportLog:
    """The reports of all completed batches, partitioned by UTC date so that lookups can prune partitions.

    A report is logged once per batch that contained it. If a batch has `late_news`, the job must call `record`
    last, or a replay would treat those reports as duplicates.
    """

    folder: Location
    reports: StructType

    @property
    def table(self) -> VersionedTable:
        schema = StructType([*self.reports, *build_schema(report_date=DATE)])
        return VersionedTable(self.folder / "ledger", schema, period_key="report_date")

    def record(self, arrivals_df: DataFrame, version: int) -> None:
        self._clock.advance(arrivals_df, version)
        self.table.commit(arrivals_df.distinct().select("*", _report_date()), version)

    def find(self, keys_df: DataFrame) -> DataFrame:
        """Return the logged reports matching ``keys_df``, which has ``report_date`` and any report columns."""
        return self.table.lookup(checkpointed(keys_df.distinct())).drop("report_date")

    def is_late(self, version: int, delay: timedelta) -> Column:
        """Return a predicate for reports at least ``delay`` behind the maximum event time of earlier batches.

        Watermarks start at the Unix epoch, so a report from an unset clock is late even in the first batch.
        """
        previous = self._clock.before(version)
        return F.unix_micros("reported_at") <= (
            max(previous.end - microseconds(delay), 0) if previous else 0
        )

    def late_news(
        self, arrivals_df: DataFrame, version: int, delay: timedelta
    ) -> DataFrame:
        """Return the distinct late reports of a batch that did not appear in any earlier batch."""
        late_df = arrivals_df.filter(self.is_late(version, delay))
        if late_df.isEmpty():
            return late_df.limit(0)
        processed_df = self.find(late_df.select(_report_date(), "report_id"))
        return checkpointed(
            late_df.distinct().join(
                processed_df.hint("merge"), "report_id", "left_anti"
            )
        )

    @property
    def _clock(self) -> EventTimeTracker:
        return EventTimeTracker(self.folder / "clock")


def _report_date() -> Column:
    return utc_date(F.col("reported_at")).alias("report_date")
