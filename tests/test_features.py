"""Tests for calendar flags, rolling means and lag features."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from demandprep import schemas
from demandprep.functions import arrays
from demandprep.operators import cleaning, features, windows
from demandprep.operators.histories import SALES
from demandprep.plans.outputs import CLEAN, FEATURES
from demandprep.session import create_small_df
from demandprep.settings import LAGS, ROLLING_WINDOWS, SplitSettings
from tests.support import (
    FIRST_DATE,
    collect_by_series,
    make_df,
    make_histories,
    collect_sorted_rows,
)

_ = None


def test_trailing_mean_requires_full_window_of_prior_days(spark):
    daily_df = make_histories(spark, [1, 2, 3, 4, _, 6, 7, 8, 9]).daily()
    expected = [[_, _, _, 2, 3, _, _, _, 7]]
    assert (
        collect_by_series(
            daily_df.withColumn("mean", arrays.trailing_mean(SALES, "day_no", 3)),
            "mean",
        )
        == expected
    )
    assert (
        collect_by_series(
            windows.with_rolling_means(daily_df, "sales", {"mean": 3}), "mean"
        )
        == expected
    )


def test_lag_preserves_nulls_and_is_partitioned_by_series(spark):
    daily_df = make_histories(spark, [1, _, 3, 4, 5], [9] * 5).daily()
    expected = [[_, _, 1, _, 3], [_, _, 9, 9, 9]]
    assert (
        collect_by_series(
            daily_df.withColumn("lag", arrays.lag_element(SALES, "day_no", 2)), "lag"
        )
        == expected
    )
    assert (
        collect_by_series(windows.with_lags(daily_df, "sales", {"lag": 2}), "lag")
        == expected
    )


def test_calendar_flags(spark):
    rows = [
        (date(2011, 1, 29), "CA", "none"),
        (date(2011, 1, 31), "TX", _),
        (date(2011, 2, 6), "NY", _),
    ]
    calendar_df = make_df(
        spark, "date date, state_id string, event_name_1 string", rows
    )
    calendar_df = calendar_df.withColumns(
        {"snap_ca": F.lit(1), "snap_tx": F.lit(0), "snap_wi": F.lit(1)}
    )
    flag_columns = ["day_of_week", "month", "is_weekend", "is_holiday", "snap"]
    actual = collect_sorted_rows(
        calendar_df.withColumns(features.calendar_flags()), "date", *flag_columns
    )
    assert [row[1:] for row in actual] == [
        (5, 1, 1, 1, 1),
        (0, 1, 0, 0, 0),
        (6, 2, 1, 0, 0),
    ]


def test_prices_have_float32_precision(spark):
    histories = make_histories(spark, [1])
    prices_df = create_small_df(
        spark, [("S", "0", histories.days.weeks()[0].key, 9.58)], schemas.PRICES
    )
    assert (
        features.build_features_from_histories(
            cleaning.clean_histories(histories, prices_df)
        )
        .first()
        .sell_price
        == 9.579999923706055
    )


def test_features_do_not_leak_current_or_future_sales(spark):
    common_prefix = list(range(40))
    daily_df = make_histories(
        spark, common_prefix + [1] * 5, common_prefix + [99] * 5
    ).daily()
    daily_df = daily_df.withColumns(features.history_features())
    for feature_name in ROLLING_WINDOWS | LAGS:
        low_series, high_series = collect_by_series(daily_df, feature_name)
        assert low_series[:41] == high_series[:41]


def test_horizon_safe_features_use_only_data_before_fold_start(spark):
    start = FIRST_DATE + timedelta(30)
    split = SplitSettings(start, start + timedelta(20), horizon=10, step=5)
    features_df = features.build_horizon_safe_features(
        make_histories(spark, list(range(42))), split
    )
    actual = collect_sorted_rows(
        features_df, "fold", "horizon_day", "sales", "rolling_7", "lag_7"
    )
    assert actual[:10] == [
        (1, day, 29 + day, 26, 22 + day if day <= 7 else _) for day in range(1, 11)
    ]
    assert [row[0] for row in actual[10:]] == [2] * 7 + [3] * 2
