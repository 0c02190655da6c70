"""Tests for forward fill, outlier capping and price joins on packed histories and daily rows."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from demandprep import schemas
from demandprep.operators import cleaning, diagnostics, windows
from demandprep.operators.prices import with_prices
from demandprep.session import create_small_df
from demandprep.settings import CleanSettings
from tests.support import (
    FIRST_DATE,
    collect_by_series,
    make_df,
    make_histories,
    collect_sorted_rows,
    count_rows_per_task,
)

_ = None


def cap_with_both_implementations(spark, sales, clean_settings=CleanSettings()):
    histories = make_histories(spark, sales)
    capped = collect_by_series(
        cleaning.cap_outliers(histories, clean_settings).daily(), "sales"
    )
    assert (
        collect_by_series(
            windows.cap_outliers(histories.daily(), "sales", clean_settings), "sales"
        )
        == capped
    )
    return capped[0]


def test_forward_fill_covers_only_first_three_days_of_gap(spark):
    histories = make_histories(spark, [_, 5, _, _, _, _, _, 2, _])
    expected = [[_, 5, 5, 5, 5, _, _, 2, 2]]
    assert (
        collect_by_series(cleaning.forward_fill_gaps(histories).daily(), "sales")
        == expected
    )
    assert (
        collect_by_series(windows.ffill(histories.daily(), "sales", limit=3), "sales")
        == expected
    )


def test_zero_fill_limit_disables_forward_fill(spark):
    filled = cleaning.forward_fill_gaps(
        make_histories(spark, [1, _]), CleanSettings(fill_limit=0)
    )
    assert collect_by_series(filled.daily(), "sales") == [[1, _]]


@pytest.mark.parametrize(
    ("sales", "expected"),
    [
        pytest.param([0, 1, 2, 3, 4, 100, _], [0, 1, 2, 3, 4, 7, _], id="spike"),
        pytest.param(
            [0, 0, 1, 1, 1, 1, 9], [1] * 7, id="no spread flattens the series"
        ),
        pytest.param(
            [0, 10, 11, 12, 13, 14], [8, 10, 11, 12, 13, 14], id="zero is raised"
        ),
        pytest.param(
            [0, 1, 1, 2, 2, 9], [0, 1, 1, 2, 2, 4], id="rounding passes the fence"
        ),
        pytest.param([0, 2, 2, 3, 3, 9], [0, 2, 2, 3, 3, 4], id="halves round to even"),
        pytest.param([-3, 1, 2, 4, 6], [0, 1, 2, 4, 6], id="return becomes zero"),
        pytest.param([0, 0, _, -1.5], [0, 0, _, -1.5], id="no positive value"),
        pytest.param([_, _], [_, _], id="all missing"),
    ],
)
def test_cap_outliers(spark, sales, expected):
    assert cap_with_both_implementations(spark, sales) == expected


def test_keep_zeros_excludes_zeros_from_capping(spark):
    assert (
        cap_with_both_implementations(
            spark, [0, -1, 1, 1, 1, 1, 9], CleanSettings(keep_zeros=True)
        )
        == [0] + [1] * 6
    )


def test_fit_before_fits_fences_only_on_days_before_cutoff(spark):
    cutoff_settings = CleanSettings(fit_before=FIRST_DATE + timedelta(3))
    assert cap_with_both_implementations(
        spark, [1, 2, 3, 50, 60, 70], cutoff_settings
    ) == [1, 2, 3, 4, 4, 4]


def reference_clean_sales(sales):
    filled = pd.Series(sales, dtype=float).ffill(limit=3).to_numpy()
    if not (filled > 0).any():
        return filled
    q1, q3 = np.percentile(filled[filled > 0], [25, 75])
    return np.rint(np.clip(filled, max(0, 2.5 * q1 - 1.5 * q3), 2.5 * q3 - 1.5 * q1))


CELLS = st.one_of(st.none(), st.just(0.0), st.integers(-8, 400).map(lambda n: n / 4))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(CELLS, min_size=14, max_size=14), min_size=20, max_size=40))
def test_clean_sales_matches_reference_implementation(spark, series):
    cleaned = collect_by_series(
        cleaning.clean_sales(make_histories(spark, *series)).daily(), "sales"
    )
    np.testing.assert_array_equal(
        np.array(cleaned, float), [reference_clean_sales(sales) for sales in series]
    )


@pytest.mark.parametrize(
    ("carry_forward", "weekly"),
    [(False, [_, 2.5, _, _, -1.0]), (True, [_, 2.5, 2.5, 2.5, -1.0])],
)
def test_weekly_prices_expand_to_days_without_backfill(spark, carry_forward, weekly):
    histories = make_histories(spark, [1] * 30, [1] * 30)
    weeks = [week.key for week in histories.days.weeks()]
    rows = [
        (weeks[1], 2.5),
        (weeks[1], 2.5),
        (weeks[2], _),
        (weeks[4], -1.0),
        (weeks[0] - 1, 9.0),
    ]
    prices_df = create_small_df(
        spark, [("S", "0", *row) for row in rows], schemas.PRICES
    )
    daily_df = with_prices(histories, prices_df, carry_forward=carry_forward).daily()
    assert collect_by_series(daily_df, "sell_price") == [
        [weekly[day // 7] for day in range(30)],
        [_] * 30,
    ]


def test_price_carry_forward_has_no_week_limit(spark):
    histories = make_histories(spark, [1] * 700)
    weeks = histories.days.weeks()
    rows = [("S", "0", weeks[0].key, 1.0), ("S", "0", weeks[99].key, 2.0)]
    prices_df = create_small_df(spark, rows, schemas.PRICES)
    daily_df = with_prices(histories, prices_df, carry_forward=True).daily()
    assert collect_by_series(daily_df, "sell_price") == [[1.0] * 693 + [2.0] * 7]


def test_missing_dates_are_inserted_with_null_sales(spark):
    rows = [("0", "S", "CA", FIRST_DATE + timedelta(n), float(n)) for n in (4, 0, 1)]
    ddl = "item_id string, store_id string, state_id string, date date, sales double"
    dense_df = windows.insert_missing_dates(make_df(spark, ddl, rows), ["state_id"])
    assert collect_by_series(dense_df, "sales") == [[0, 1, _, _, 4]]
    assert collect_by_series(dense_df, "state_id") == [["CA"] * 5]


def test_gap_runs_are_classified_by_position_and_nulls_end_zero_runs(spark):
    histories = make_histories(spark, [_, 0, 0, _, 0, 1, _, _, _, _], [0] * 10)
    runs_df = diagnostics.find_gap_runs(histories, min_zero_days=2).orderBy(
        "item_id", "start_date"
    )
    assert [
        tuple(row)
        for row in runs_df.select("kind", "run_days", "place", "filled_days").collect()
    ] == [
        ("missing", 1, "leading", 0),
        ("zero", 2, "inner", 0),
        ("missing", 1, "inner", 1),
        ("missing", 4, "trailing", 3),
        ("zero", 10, "whole", 0),
    ]


def test_series_without_positive_sales_has_null_fences(spark):
    fences_df = diagnostics.compute_outlier_fences(
        make_histories(spark, [0, -1, _])
    ).drop(*schemas.SERIES_KEY)
    assert collect_sorted_rows(fences_df) == [(0, _, _, _, _, 0, 0)]


def test_clean_daily_rows_accounts_for_missing_dates_when_sizing_tasks(
    spark, monkeypatch
):
    monkeypatch.setattr("demandprep.session.ROWS_PER_TASK", 1000)
    histories = make_histories(spark, *[[1] * 50] * 400)
    prices_df = create_small_df(
        spark, [("S", "0", histories.days.weeks()[0].key, 2.0)], schemas.PRICES
    )
    clean_df = cleaning.clean_daily_rows(
        histories.daily().where("day_no IN (0, 49)"), histories.days, prices_df
    )
    rows_per_task = count_rows_per_task(clean_df, "sell_price")
    assert sum(rows_per_task) == 20_000 and max(rows_per_task) <= 2000
