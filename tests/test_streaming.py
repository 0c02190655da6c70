"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from demandprep.errors import MissingOutputError
from demandprep.functions.calendar import utc_date
from demandprep.queries import streams, streams_sql
from demandprep.sources.versioned import VersionedTable
from demandprep.streaming import prices
from tests.support import assert_same_rows, make_df, run_sql

JOBS = [name for name in dir(streams) if name.startswith("stream_")]


def split_into_deliveries(odd_dir: str, table_name: str) -> list[pa.Table]:
    """Split a table into two overlapping batches, later rows first, to simulate out-of-order and duplicate data."""
    table = pq.read_table(Path(odd_dir) / f"{table_name}.parquet")
    return [table.slice(table.num_rows // 4), table.slice(0, table.num_rows // 2 + 1)]


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, odd_dir, tmp_path_factory):
    """Run the selected jobs concurrently, failing each after the first commit of its second batch, then restarting."""
    original_commit = VersionedTable.commit
    failing_dirs = set()

    def commit_then_fail(table, *args):
        original_commit(table, *args)
        if not failing_dirs.isdisjoint(Path(table.location.path).parents):
            raise OSError("stopped after the first commit")

    def run_with_restart(name, job_dir):
        table_name = "price_files" if name == "stream_price_files" else "sales_feed"
        data_dir = job_dir / "data"
        source_dir = job_dir / "data" / f"{table_name}.parquet"
        shutil.copytree(
            odd_dir, data_dir, ignore=shutil.ignore_patterns(source_dir.name)
        )
        source_dir.mkdir()
        run_job = partial(
            getattr(streams, name), spark, str(data_dir), str(job_dir / "out")
        )

        first_batch, second_batch = split_into_deliveries(odd_dir, table_name)
        pq.write_table(first_batch, source_dir / "1.parquet")
        run_job()
        pq.write_table(second_batch, source_dir / "2.parquet")
        failing_dirs.add(job_dir)
        with pytest.raises(StreamingQueryException, match="stopped after"):
            run_job()
        failing_dirs.remove(job_dir)
        return run_job().toArrow()

    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    selected_jobs = [item.callspec.params["name"] for item in dependent_tests]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(VersionedTable, "commit", commit_then_fail)
        return {
            name: pool.submit(run_with_restart, name, tmp_path_factory.mktemp(name))
            for name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_mid_batch_failure(interrupted_runs, odd_dir, name):
    assert_same_rows(
        interrupted_runs[name].result(),
        run_sql(odd_dir, getattr(streams_sql, name.upper())),
    )


def test_job_leaves_session_config_unchanged(spark, odd_dir):
    original_conf = spark.conf.getAll
    streams.stream_report_lateness(spark, odd_dir)
    assert spark.conf.getAll == original_conf


def test_job_fails_when_tables_exist_without_checkpoint(spark, odd_dir, tmp_path):
    streams.stream_report_lateness(spark, odd_dir, str(tmp_path))
    shutil.rmtree(tmp_path / "report_lateness" / "checkpoint")
    with pytest.raises(MissingOutputError, match="is gone"):
        streams.stream_report_lateness(spark, odd_dir, str(tmp_path))


def test_utc_date_ignores_session_time_zone(spark):
    session = spark.newSession()
    timestamps_df = make_df(session, "at timestamp", [(datetime(2016, 5, 24, 23, 30),)])
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    assert timestamps_df.select(utc_date(F.col("at"))).first()[0] == date(2016, 5, 24)
