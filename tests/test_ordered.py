"""Tests for as-of joins and dense ranks against a brute-force reference, including groups that span many tasks."""

import random
from collections import Counter
from datetime import date, datetime

import pytest

from demandprep.errors import SchemaError
from demandprep.operators import ordered
from demandprep.operators.ordered import asof_join, with_dense_rank
from tests.support import (
    collect_row_counts,
    make_df,
    collect_sorted_rows,
    with_fixed_partitions,
)

ROWS = 6000


@pytest.fixture(scope="module")
def session(spark):
    return with_fixed_partitions(spark)


def make_random_rows(num_rows, seed):
    """Generate skewed rows: about half share one key and about a third share one time value."""
    rng = random.Random(seed)
    keys = ["hot"] * 5 + ["a", "b", "c", f"only{seed}", None]
    times = [*range(40), None, *[20] * 20]
    return [
        (rng.choice(keys), rng.choice(times), rng.randrange(3), rng.randrange(99))
        for _ in range(num_rows)
    ]


@pytest.mark.parametrize(
    ("offers", "strict", "tolerance"),
    [(300, False, None), (12, False, None), (40, True, 3), (0, False, 1)],
)
def test_backward_asof_join_matches_latest_prior_row(
    session, offers, strict, tolerance
):
    left_rows = make_random_rows(400, 1)
    right_rows = make_random_rows(offers, 2)

    def find_expected_match(key, time):
        candidates = [
            row[1:]
            for row in right_rows
            if row[0] == key and None not in (key, time, row[1])
        ]
        within_tolerance = [
            row for row in candidates if strict <= time - row[0] <= (tolerance or 99)
        ]
        return max(
            within_tolerance,
            key=lambda row: (row[0], row[2], row[1]),
            default=(None,) * 3,
        )

    joined_df = asof_join(
        make_df(
            session, "group string, time int, row int, match int", left_rows
        ).coalesce(4),
        make_df(
            session, "group string, since int, turn int, stretch int", right_rows
        ).coalesce(3),
        *(["group"], "time", "since"),
        ties=["stretch"],
        strict=strict,
        tolerance=tolerance,
    )
    assert joined_df.columns == [
        "group",
        "time",
        "row",
        "match",
        "since",
        "turn",
        "stretch",
    ]
    assert collect_row_counts(joined_df) == Counter(
        (*row, *find_expected_match(*row[:2])) for row in left_rows
    )


@pytest.mark.parametrize(
    ("kind", "start", "tick"),
    [
        ("date", date(2016, 3, 1), date.resolution),
        ("timestamp", datetime(2016, 3, 1), datetime.resolution),
    ],
)
def test_tolerance_is_days_for_dates_and_microseconds_for_timestamps(
    spark, kind, start, tick
):
    left_df = make_df(
        spark,
        f"key int, n int, asked {kind}",
        [(1, n, start + n * tick) for n in (-1, 0, 2, 3)],
    )
    right_df = make_df(spark, f"key int, since {kind}, price double", [(1, start, 2.5)])
    joined_df = asof_join(left_df, right_df, ["key"], "asked", "since", tolerance=2)
    assert collect_sorted_rows(joined_df, "n", "price") == [
        (-1, None),
        (0, 2.5),
        (2, 2.5),
        (3, None),
    ]


@pytest.mark.parametrize(
    ("direction", "offers", "strict", "tolerance"),
    [
        ("forward", 300, False, None),
        ("forward", 12, True, 9),
        ("nearest", 30, False, 4),
        ("nearest", 90, True, None),
    ],
)
def test_asof_join_matches_next_or_nearest_row(
    session, direction, offers, strict, tolerance
):
    left_rows = make_random_rows(400, 1)
    right_rows = make_random_rows(offers, 2)

    def find_expected_match(key, time):
        candidates = [
            row[1:]
            for row in right_rows
            if row[0] == key and None not in (key, time, row[1])
        ]
        in_direction = [
            row for row in candidates if direction == "nearest" or row[0] >= time
        ]
        within_tolerance = [
            row
            for row in in_direction
            if strict <= abs(time - row[0]) <= (tolerance or 99)
        ]
        return min(
            within_tolerance,
            key=lambda r: (abs(time - r[0]), r[0], -r[2], -r[1]),
            default=(None,) * 3,
        )

    joined_df = asof_join(
        make_df(
            session, "group string, time int, row int, offer int", left_rows
        ).coalesce(4),
        make_df(
            session, "group string, time int, time_right int, Offer int", right_rows
        ).coalesce(3),
        *(["group"], "time", "time"),
        direction=direction,
        ties=["Offer"],
        strict=strict,
        tolerance=tolerance,
    )
    assert joined_df.columns[4:] == ["time_right_right", "time_right", "Offer_right"]
    assert collect_row_counts(joined_df) == Counter(
        (*row, *find_expected_match(*row[:2])) for row in left_rows
    )


def test_asof_join_matches_int_and_long_keys_and_treats_timestamp_ntz_as_utc(spark):
    pacific_session = spark.newSession()
    pacific_session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    # This local time falls in the daylight saving time gap of the session time zone.
    left_df = pacific_session.sql(
        "SELECT 1 AS key, TIMESTAMP_NTZ '2016-03-13 02:30:00.000002' AS asked"
    )
    since_expr = (
        "timestamp_micros(unix_micros(TIMESTAMP '2016-03-13 02:30:00Z') + id) AS since"
    )
    right_df = pacific_session.range(5).selectExpr("1L AS key", since_expr, "id")
    assert collect_sorted_rows(
        asof_join(left_df, right_df, ["key"], "asked", "since", tolerance=0), "id"
    ) == [(2,)]


def test_asof_join_rejects_mismatched_time_types_and_invalid_direction(spark):
    df = make_df(spark, "key int, day date, moment timestamp", [])
    with pytest.raises(SchemaError, match="date, timestamp"):
        asof_join(df, df, ["key"], "day", "moment")
    with pytest.raises(ValueError, match="direction"):
        asof_join(df, df, ["key"], "day", "day", direction="sideways")


def test_rows_with_same_key_and_time_are_split_across_window_partitions(
    session, monkeypatch
):
    captured_dfs = []
    original_in_stretches = ordered.in_stretches
    monkeypatch.setattr(
        ordered,
        "in_stretches",
        lambda *args: captured_dfs.append(original_in_stretches(*args))
        or captured_dfs[0],
    )
    df = session.range(ROWS, numPartitions=20)
    left_df = df.selectExpr("0 AS key", "7 AS asked")
    right_df = df.selectExpr("0 AS key", "7 AS since", "id")
    assert collect_row_counts(
        asof_join(left_df, right_df, ["key"], "asked", "since")
    ) == {(0, 7, 7, ROWS - 1): ROWS}
    assert (
        max(collect_row_counts(captured_dfs[0].select("stretch")).values())
        < 2 * ROWS / 6
    )


def test_dense_ranks_continue_across_range_partitions(session):
    rows = [row[:3] for row in make_random_rows(900, 3)]

    def compute_expected_rank(key, value):
        return 1 + len(
            {row[1] for row in rows if row[0] == key and (row[1] or 0) > value}
        )

    df = make_df(session, "group string, score int, stretch int", rows).coalesce(9)
    ranked_df = with_dense_rank(df, ["group"], "score", "rank")
    assert collect_row_counts(ranked_df) == Counter(
        (*row, None if row[1] is None else compute_expected_rank(*row[:2]))
        for row in rows
    )
    assert with_dense_rank(df.limit(0), ["group"], "score", "rank").isEmpty()
