"""Tests for event-time streaming jobs: output after each micro-batch, state size and late data."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import count, pairwise, permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from demandprep import schemas
from demandprep.settings import FeedSettings
from demandprep.sources.inputs import ParquetInputs
from demandprep.sources.storage import Location
from demandprep.sources.versioned import SoftDeleteTable
from demandprep.streaming import activity, reports, silence
from demandprep.streaming.event_time import ProcessedReportLog
from demandprep.streaming.jobs import read_parquet_stream
from tests.support import make_arrow_table, collect_row_counts

# Daylight saving time starts the following night in the session time zone.
START = datetime(2016, 3, 12)
MINUTE, HOUR, DAY = (seconds * 10**6 for seconds in (60, 3600, 86_400))


class FeedSimulator:
    """File-based streaming source that tests write reports to. Times are microseconds since `START`."""

    def __init__(self, spark, base_dir):
        self.spark = spark.newSession()
        self._path = base_dir / "inbox"
        self._files = count()
        self.spark.conf.set("spark.sql.shuffle.partitions", 2)
        self.spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        self._path.mkdir()
        self.feed = read_parquet_stream(
            Location(self.spark, str(self._path)), schemas.FEED
        )
        self.folder = Location(self.spark, str(base_dir / "out"))
        self.state_rows = self.stores = None

    def deliver(self, job, *rows):
        """Write the rows to a new file, restart the job and return its result table once it has caught up."""
        pq.write_table(
            make_arrow_table(rows, schemas.FEED),
            self._path / f"{next(self._files)}.parquet",
        )
        query = job.start(availableNow=True)
        query.awaitTermination()
        state_operators = query.lastProgress.stateOperators
        self.state_rows = max((op.numRowsTotal for op in state_operators), default=0)
        self.stores = {
            op.numStateStoreInstances / op.numShufflePartitions
            for op in state_operators
        }
        result_df = job.result.read()
        start_micros = (START - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        time_cols = {
            name: F.unix_micros(name) - start_micros
            for name, dtype in result_df.dtypes
            if dtype == "timestamp"
        }
        return result_df.withColumns(time_cols)


@pytest.fixture
def inbox(spark, tmp_path):
    return FeedSimulator(spark, tmp_path)


def report(report_id, time, **overrides):
    defaults = {
        "item_id": "I1",
        "store_id": "CA_1",
        "d": "d_1950",
        "sales": 1.0,
        "time": time,
    }
    return (
        defaults
        | {"report_id": report_id, "reported_at": START + timedelta(microseconds=time)}
        | overrides
    )


def make_steady_batches():
    """Return three ten-day batches with a report every six hours, plus a batch of late reports and duplicates."""
    batches = [
        [report(n, n * 6 * HOUR) for n in range(first_id, first_id + 40)]
        for first_id in (0, 40, 80)
    ]
    late_reports = [report(1000 + n, n * 2 * DAY + n % 2) for n in range(16)]
    batches[1] += batches[0][-2:]
    return batches, late_reports * 2 + batches[1][::5] + batches[2][::3]


def forbid_report_log_lookups(patch):
    patch.setattr(
        ProcessedReportLog,
        "find",
        lambda *_: pytest.fail("reports that are on time need no look-up"),
    )


def test_report_rates_count_late_reports_once_with_bounded_state(inbox, monkeypatch):
    job = activity.report_rates(inbox.feed, inbox.folder)
    batches, late_batch = make_steady_batches()
    with monkeypatch.context() as patch:
        forbid_report_log_lookups(patch)
        for batch in batches:
            inbox.deliver(job, *batch)
            assert inbox.state_rows == 2 * 4
    rates = inbox.deliver(job, *late_batch).collect()
    assert inbox.state_rows < 3 * 4

    time_by_id = {
        row["report_id"]: row["time"]
        for batch in (*batches, late_batch)
        for row in batch
    }

    def count_per_window(event_times):
        return Counter(
            (time // (6 * HOUR) - offset) * 6 * HOUR
            for time in event_times
            for offset in range(4)
        )

    assert {row.window_start: row.reports for row in rates} == count_per_window(
        time_by_id.values()
    )
    late_times = (
        time
        for report_id, time in time_by_id.items()
        if report_id >= 1000 and time <= time_by_id[119] - 2 * DAY
    )
    assert {
        row.window_start: row.late_arrivals for row in rates if row.late_arrivals
    } == count_per_window(late_times)


def test_latest_sales_deduplicates_reports_after_state_eviction(inbox, monkeypatch):
    job = reports.latest_sales(inbox.feed, inbox.folder)
    seen = set()

    def deliver_and_check(batch):
        seen.update((row["time"], row["report_id"]) for row in batch)
        (latest,) = inbox.deliver(job, *batch).collect()
        assert (latest.reported_at, latest.report_id, latest.report_count) == (
            *max(seen),
            len(seen),
        )
        assert inbox.state_rows <= 40 + 2 * 4

    batches, late_batch = make_steady_batches()
    with monkeypatch.context() as patch:
        forbid_report_log_lookups(patch)
        for batch in batches:
            deliver_and_check(batch)
    deliver_and_check(late_batch)
    deliver_and_check([*late_batch, report(2000, 0)])
    assert inbox.state_rows < 3 * 4


@pytest.mark.parametrize(
    ("job_of", "count"),
    [
        (reports.latest_sales, "sum(report_count)"),
        (activity.report_rates, "sum(reports) / 4"),
    ],
)
def test_reports_timestamped_near_unix_epoch_are_counted_once(inbox, job_of, count):
    job = job_of(inbox.feed, inbox.folder)
    epoch = (datetime(1970, 1, 1) - START) // timedelta(microseconds=1)
    first_batch = [report(1, epoch), report(2, epoch - HOUR), report(3, epoch + 1)]
    assert inbox.deliver(job, *first_batch).selectExpr(count).first()[0] == 3
    assert (
        inbox.deliver(job, *first_batch, report(4, epoch - 1))
        .selectExpr(count)
        .first()[0]
        == 4
    )


def test_corrections_are_appended_once_with_bounded_join_state(inbox, monkeypatch):
    job = activity.report_corrections(inbox.feed, inbox.folder)
    seen = set()

    def deliver_and_check(batch):
        seen.update((row["time"], row["report_id"]) for row in batch)
        expected = [
            (a[1], b[1])
            for a, b in permutations(seen, 2)
            if a < b and b[0] - a[0] <= 3 * DAY
        ]
        assert collect_row_counts(
            inbox.deliver(job, *batch).select("report_id", "correction_id")
        ) == Counter(expected)
        assert inbox.state_rows < (8 + 5 + 3) * 4
        assert inbox.stores == {1}

    batches, late_batch = make_steady_batches()
    with monkeypatch.context() as patch:
        forbid_report_log_lookups(patch)
        for batch in batches:
            deliver_and_check(batch)
    deliver_and_check(late_batch)
    deliver_and_check([*late_batch, report(2000, 0), report(2001, 28 * DAY + 1)])


def test_late_report_merges_two_sessions_and_deletes_originals(inbox):
    job = activity.upload_sessions(inbox.feed, inbox.folder)

    def deliver_and_get_sessions(*rows):
        return sorted(
            collect_row_counts(
                inbox.deliver(job, *rows).filter("store_id = 'CA_1'").drop("store_id")
            )
        )

    spaced_reports = [
        report(1, -30 * MINUTE),
        report(2, 30 * MINUTE, item_id="I2"),
        report(3, HOUR + 1, d=None),
    ]
    last_session = (HOUR + 1, HOUR + 1, 1, 1, 0)
    earlier_sessions = [(time, time, 1, 1, 1) for time in (-30 * MINUTE, 30 * MINUTE)]
    assert deliver_and_get_sessions(*spaced_reports, report(9, 0, store_id="ca_1")) == [
        *earlier_sessions,
        last_session,
    ]
    assert deliver_and_get_sessions(report(4, 0, d=""), spaced_reports[0]) == [
        (-30 * MINUTE, 30 * MINUTE, 3, 2, 2),
        last_session,
    ]
    assert deliver_and_get_sessions(report(5, -50 * MINUTE), report(6, HOUR)) == [
        (-50 * MINUTE, HOUR + 1, 6, 2, 2)
    ]


def test_timer_emits_one_alert_and_later_reports_close_or_retract_it(
    inbox, odd_dir, monkeypatch
):
    job = silence.silent_series(
        inbox.feed, ParquetInputs(inbox.spark, odd_dir), inbox.folder
    )

    def deliver_and_get_alerts(*rows):
        alerts_df = inbox.deliver(job, *rows).filter(
            "item_id = 'I1' AND store_id = 'CA_1'"
        )
        return sorted(
            collect_row_counts(
                alerts_df.select("silent_since", "resumed_at")
            ).elements()
        )

    def heartbeat(time):
        return report(-time, time, d="unknown")

    assert (
        deliver_and_get_alerts(report(1, 0), report(2, 2 * DAY), heartbeat(4 * DAY))
        == []
    )
    assert deliver_and_get_alerts(heartbeat(5 * DAY)) == []
    assert deliver_and_get_alerts(heartbeat(5 * DAY + 1)) == [(2 * DAY, None)]

    row_counts = []
    original_replace = SoftDeleteTable.replace
    monkeypatch.setattr(
        SoftDeleteTable,
        "replace",
        lambda *args: row_counts.append(args[2].count()) or original_replace(*args),
    )
    assert deliver_and_get_alerts(report(3, 7 * DAY), heartbeat(10 * DAY)) == [
        (2 * DAY, 7 * DAY)
    ]
    assert deliver_and_get_alerts(heartbeat(20 * DAY)) == [
        (2 * DAY, 7 * DAY),
        (7 * DAY, None),
    ]
    assert inbox.state_rows == 1
    assert deliver_and_get_alerts(report(4, 5 * DAY), report(5, 11 * DAY)) == [
        (7 * DAY, 11 * DAY),
        (11 * DAY, None),
    ]
    assert max(row_counts) == 2


def test_silence_alerts_match_reference_after_each_out_of_order_batch(inbox, odd_dir):
    rng, seen, items = random.Random(6), [], ["I1", "I2", "I3", "I4"]
    settings = FeedSettings(silence_limit=timedelta(hours=5))
    job = silence.silent_series(
        inbox.feed, ParquetInputs(inbox.spark, odd_dir), inbox.folder, settings
    )
    for min_hour, max_hour in ((20, 24), (22, 60), (0, 70)):
        times = (rng.randint(min_hour, max_hour) * HOUR for _ in range(12))
        batch = [
            report(len(seen) + n, time, item_id=rng.choice(items[1:]))
            for n, time in enumerate(times)
        ]
        seen += batch
        expected, bounds = Counter(), {
            agg(row["time"] for row in seen) for agg in (min, max)
        }
        for item in items:
            item_times = {row["time"] for row in seen if row["item_id"] == item}
            gaps = (
                (a, b)
                for a, b in pairwise(sorted(item_times | bounds))
                if b - a > 5 * HOUR
            )
            expected.update(
                (item, "CA_1", a, a + 5 * HOUR, b if b in item_times else None)
                for a, b in gaps
            )
        alerts_df = inbox.deliver(job, *batch)
        assert (
            collect_row_counts(
                alerts_df.filter(alerts_df.item_id.isin(items)).filter(
                    "store_id = 'CA_1'"
                )
            )
            == expected
        )
