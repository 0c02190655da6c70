"""Tests for as-of prices, lost sales and best sellers, checked by hand or against a plain Python reference."""

import random
import re
from collections import Counter
from datetime import datetime, timedelta

from demandprep import schemas
from demandprep.operators import activity, revenue
from demandprep.session import create_small_df
from tests.support import (
    FIRST_DATE,
    collect_row_counts,
    make_df,
    make_histories,
    collect_sorted_rows,
)

START = datetime(2016, 5, 24)
PRICE_LINES_DDL = (
    "store_id string, item_id string, wm_yr_wk long, sell_price double, "
    "received_at timestamp, file_id long, line_no int"
)


def day(offset):
    return FIRST_DATE + timedelta(offset)


def test_report_prices_are_point_in_time_correct(spark, capsys):
    rng = random.Random(4)
    histories = make_histories(spark, *[[0] * 42] * 6)
    weeks = [week.key for week in histories.days.weeks()]

    def random_timestamp():
        return START + timedelta(hours=rng.randrange(12))

    def random_price():
        return rng.choice(
            [None, 0.0, -1.0, *(quarters / 4 for quarters in range(1, 20))]
        )

    prices = [
        ("S", item, week, random_price())
        for item in "0123"
        for week in weeks
        if rng.random() < 0.4
    ] * 2
    lines = [
        (
            "S",
            rng.choice("1234"),
            rng.choice([*weeks, 7]),
            random_price(),
            random_timestamp(),
            rng.randrange(3),
            n,
        )
        for n in range(70)
    ]
    reports = [
        (
            n,
            rng.choice("0123459"),
            "S",
            None,
            f"d_{rng.randrange(44)}",
            sales,
            random_timestamp(),
            None,
        )
        for n, sales in enumerate(rng.choices([None, -2.0, 3.0], k=500))
    ]

    def compute_expected_row(
        report_id, item, _store, _state, day_label, sales, reported_at, _note
    ):
        versions = [
            (row[2], datetime.min, None, 0, row[3]) for row in prices if row[1] == item
        ]
        versions += [(row[2], *row[4:], row[3]) for row in lines if row[1] == item]
        eligible = [
            row
            for row in versions
            if (row[4] or 0) > 0 and row[0] in weeks[: (int(day_label[2:]) + 6) // 7]
        ]
        week, _, file_id, _, as_of_price = max(
            (row for row in eligible if row[1] <= reported_at), default=[None] * 5
        )
        expected_revenue = None if None in (sales, as_of_price) else sales * as_of_price
        return (
            report_id,
            week,
            as_of_price,
            file_id,
            expected_revenue,
            max(eligible, default=[None])[-1],
        )

    priced_df = revenue.join_report_prices(
        create_small_df(spark, reports * 2, schemas.FEED).coalesce(3),
        *(
            histories.frame,
            histories.days,
            create_small_df(spark, prices, schemas.PRICES),
            make_df(spark, PRICE_LINES_DDL, lines),
        ),
    )
    valid_reports = (
        row for row in reports if row[1] != "9" and row[4] not in ("d_0", "d_43")
    )
    actual_df = priced_df.select(
        "report_id", "price_week", "sell_price", "file_id", "revenue", "final_price"
    )
    assert collect_row_counts(actual_df) == Counter(
        compute_expected_row(*row) for row in valid_reports
    )
    priced_df.explain()
    assert not re.search("Join|Cartesian", capsys.readouterr().out)


def test_lost_sales_are_split_by_effective_price_period(spark):
    stocked_out = [100, 100, *[2, None, 4, 3] * 7, *[0] * 33]
    late_launch = [0] * 28 + [None] + [0] * 27 + [1] * 7
    returns_only = [-1] * 35 + [0] * 28
    histories = make_histories(spark, stocked_out, late_launch, returns_only, [0] * 63)
    weeks = [week.key for week in histories.days.weeks()]
    prices_by_item = {
        "0": [2, 2, 2, 2, 2, 2, 0, 2, 5],
        "1": [1] * 9,
        "2": [None] * 8 + [3],
    }
    prices = [
        ("S", item, *row)
        for item, weekly in prices_by_item.items()
        for row in zip(weeks, weekly, strict=True)
    ]
    lost_df = revenue.estimate_lost_sales(
        histories, create_small_df(spark, prices * 2, schemas.PRICES)
    ).drop("store_id")
    assert collect_sorted_rows(lost_df) == [
        ("0", day(30), day(62), day(0), day(41), 2, 12, 3, 72),
        ("0", day(30), day(62), day(49), day(55), 2, 7, 3, 42),
        ("0", day(30), day(62), day(56), day(62), 5, 7, 3, 105),
        ("1", day(0), day(27), day(0), day(62), 1, 28, None, None),
        ("2", day(35), day(62), day(56), day(62), 3, 7, -1, 0),
    ]


def test_zero_runs_are_classified_by_likely_cause(spark):
    trailing_zeros = [2] * 31 + [0] * 32
    histories = make_histories(spark, *[trailing_zeros] * 5, [0] * 63)
    weeks = [week.key for week in histories.days.weeks()]
    prices_by_item = {
        "0": [2] * 4 + [None, 0, None, None, None],
        "1": [2] * 4 + [4] + [1] * 4,
        "2": [2] * 5 + [3] * 4,
        "3": [2] * 4 + [1] + [4] * 4,
        "4": [1] * 3 + [2, None] + [2] * 4,
        "5": [2] * 9,
    }
    prices = [
        ("S", item, *row)
        for item, weekly in prices_by_item.items()
        for row in zip(weeks, weekly, strict=True)
    ]
    causes_df = revenue.classify_zero_runs(
        histories, create_small_df(spark, prices * 2, schemas.PRICES)
    )
    assert collect_sorted_rows(
        causes_df, "item_id", "run_start", "repriced_on", "change_pct", "cause"
    ) == [
        ("0", day(31), None, None, "unlisted"),
        ("1", day(31), day(28), 100, "price_rise"),
        ("2", day(31), day(35), 50, "price_rise"),
        ("3", day(31), day(28), -50, "stock_out"),
        ("4", day(31), None, None, "stock_out"),
        ("5", day(0), None, None, "no_demand"),
    ]


def test_best_sellers_use_calendar_day_window_and_dense_rank(spark):
    sales_by_item = {
        "a": {0: 50, 1: 0.1, 7: 0.2},
        "b": {7: 0.3},
        "c": {6: 1, 7: -2},
        "d": {7: None},
    }
    rows = [
        (item, "S", day(n), sales)
        for item, daily in sales_by_item.items()
        for n, sales in daily.items()
    ]
    reports_df = make_df(
        spark, "item_id string, store_id string, date date, sales double", rows
    )
    ranked_df = activity.rank_best_sellers(reports_df)
    assert collect_sorted_rows(
        ranked_df.filter(ranked_df.date == day(7)).drop("store_id", "date")
    ) == [
        ("a", 2, 0.3, 1),
        ("b", 1, 0.3, 1),
        ("c", 2, -1, 2),
        ("d", 0, None, None),
    ]
