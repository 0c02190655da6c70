"""Tests for range-frame window sums against a brute-force reference, including groups that span many tasks."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from demandprep.errors import SchemaError
from demandprep.operators.activity import compute_trailing_volume
from demandprep.operators.frames import RangeSum, with_range_sums
from tests.support import (
    collect_row_counts,
    make_df,
    collect_sorted_rows,
    count_rows_per_task,
    with_fixed_partitions,
)

WINDOW_FRAMES = {
    "recent": (-3, 0),
    "around": (-50, 50),
    "ahead": (2, 5),
    "tied": (0, 0),
}


@pytest.fixture(scope="module")
def session(spark):
    return with_fixed_partitions(spark)


@pytest.mark.parametrize(("count", "by"), [(600, ["group"]), (60, []), (0, ["group"])])
def test_range_sums_match_brute_force_reference(session, count, by):
    rng = random.Random(count)
    keys = ["hot"] * 4 + ["a", "b", None]
    times = [*range(40), None, *[20] * 20]
    values = [None, -7, 0, 3, 99]
    rows = [
        (rng.choice(keys), rng.choice(times), rng.choice(values)) for _ in range(count)
    ]

    def compute_expected_sum(key, time, start, end):
        group_rows = [
            row for row in rows if row[1] is not None and (row[0] == key or not by)
        ]
        return (
            None
            if time is None
            else sum(row[2] or 0 for row in group_rows if start <= row[1] - time <= end)
        )

    df = make_df(session, "group string, time int, row int", rows).coalesce(3)
    range_sums = {
        name: RangeSum(F.col("row"), *bounds) for name, bounds in WINDOW_FRAMES.items()
    }
    expected = Counter(
        (
            *row,
            *(
                compute_expected_sum(*row[:2], *bounds)
                for bounds in WINDOW_FRAMES.values()
            ),
        )
        for row in rows
    )
    assert collect_row_counts(with_range_sums(df, by, "time", range_sums)) == expected


@pytest.mark.parametrize("time", ["id", "0"])
def test_hot_key_is_split_across_tasks_even_when_all_times_are_equal(session, time):
    df = session.range(6000, numPartitions=8).selectExpr(
        "'hot' AS key", f"{time} AS at"
    )
    summed_df = with_range_sums(
        df, ["key"], "at", {"rows": RangeSum(F.lit(1), -9999, 9999)}
    )
    assert max(count_rows_per_task(summed_df, "rows")) <= 6000 * 0.7
    assert collect_sorted_rows(summed_df.select("rows").distinct()) == [(6000,)]


def test_range_sum_keeps_precision_after_large_value_and_overwrites_column(session):
    large_amount = Decimal(10**17)
    small_amount = Decimal("0.000000001")
    df = make_df(
        session,
        "at int, amount decimal(28, 9)",
        [(2**31 - 3, large_amount), (2**31 - 1, small_amount)],
    )
    summed_df = with_range_sums(df, [], "at", {"amount": RangeSum(F.col("amount"), -1)})
    assert collect_sorted_rows(summed_df) == collect_sorted_rows(df)


def test_rejects_floating_point_values_and_reversed_frame_bounds(session):
    with pytest.raises(SchemaError, match="decimals"):
        with_range_sums(
            session.range(1), [], "id", {"half": RangeSum(F.col("id") / 2, -1)}
        )
    with pytest.raises(ValueError, match="before it starts"):
        RangeSum(F.lit(1), 1)


def test_trailing_volume_deduplicates_reports_and_excludes_frame_start(spark):
    def make_report(report_id, hours, sales, store="S"):
        return report_id, store, datetime(2016, 3, 1) + timedelta(hours=hours), sales

    first_week_reports = [
        make_report(1, 0, 1.5),
        make_report(2, 23, 2.0),
        make_report(2, 23, 2.0),
        make_report(3, 24, None),
    ]
    later_reports = [
        make_report(4, 191, float("inf")),
        make_report(5, 191, 9.0, store=None),
    ]
    schema = "report_id long, store_id string, reported_at timestamp, sales double"
    feed_df = make_df(spark, schema, first_week_reports + later_reports)
    assert collect_sorted_rows(
        compute_trailing_volume(feed_df).drop("store_id", "reported_at")
    ) == [
        (1, 1, 1.5, 0, 0.0, None),
        (2, 2, 3.5, 0, 0.0, None),
        (3, 2, 2.0, 0, 0.0, None),
        (4, 1, 0.0, 2, 3.5, -50.0),
    ]


def test_rows_per_task_are_bounded_regardless_of_compression_ratio(spark, monkeypatch):
    monkeypatch.setattr("demandprep.session.ROWS_PER_TASK", 900)
    df = spark.range(6000).selectExpr("'hot' AS key", "id AS at")
    summed_df = with_range_sums(df, ["key"], "at", {"rows": RangeSum(F.lit(1), -9)})
    assert max(count_rows_per_task(summed_df, "rows")) < 600
    assert collect_sorted_rows(summed_df, "at", "rows") == [
        (at, min(at + 1, 10)) for at in range(6000)
    ]
