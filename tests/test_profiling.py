"""Tests for series profiling, including edge cases."""

import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from demandprep.operators import cleaning, profiling, windows
from tests.support import FIRST_DATE, make_histories, collect_sorted_rows

_ = None


def collect_profiles(spark, *series):
    profile_df = profiling.build_series_profile(
        make_histories(spark, *series).daily(), "full"
    )
    return sorted(profile_df.collect(), key=lambda row: int(row.item_id))


def test_null_days_count_toward_ratios_and_trend_positions(spark):
    (profile,) = collect_profiles(spark, [0, 2, _, 6, 0])
    assert profile[2:9] == pytest.approx(
        (2, math.sqrt(8), math.sqrt(2), 0.4, 0.2, 0.4, 5)
    )


def test_single_value_has_null_std_and_zero_trend(spark):
    (profile,) = collect_profiles(spark, [_, 5])
    assert (profile.mean_sales, profile.std_sales, profile.cv, profile.trend_slope) == (
        5,
        _,
        _,
        0,
    )


def test_all_null_series_is_regular(spark):
    (profile,) = collect_profiles(spark, [_, _])
    assert profile[2:10] == (_, _, _, 0, 1, 0, 2, "regular")


def test_thirty_percent_zeros_is_intermittent(spark):
    profiles = collect_profiles(spark, [0] * 3 + [1] * 7, [0] * 2 + [1] * 8)
    assert [profile.demand_type for profile in profiles] == ["intermittent", "regular"]


def test_cv_is_null_when_mean_is_near_zero(spark):
    assert [
        profile.cv
        for profile in collect_profiles(spark, [0.75] + [0] * 99, [1] + [0] * 99)
    ] == [_, 10]


def test_std_is_zero_for_constants_and_numerically_stable_for_large_values(spark):
    large_values = [1e9 + n % 3 for n in range(50)]
    constant_profile, large_profile = collect_profiles(spark, [0.1] * 50, large_values)
    assert constant_profile.std_sales == 0
    assert large_profile.std_sales == pytest.approx(
        statistics.stdev(large_values), rel=1e-6
    )


def test_cv_is_independent_of_value_order(spark):
    values = [n * n % 17 for n in range(300)]
    shuffled = [random.Random(seed).sample(values, len(values)) for seed in range(10)]
    assert len({profile.cv for profile in collect_profiles(spark, *shuffled)}) == 1


def test_trend_of_sparse_series_can_use_row_index(spark):
    sparse_df = make_histories(spark, range(10)).daily().filter("day_no % 2 = 0")
    per_row_df = profiling.build_series_profile(
        windows.day_index(sparse_df), "full", position=F.col("day_index")
    )
    assert per_row_df.first().trend_slope == pytest.approx(2)
    assert profiling.build_series_profile(
        sparse_df, "full"
    ).first().trend_slope == pytest.approx(1)


def test_pre_test_scope_excludes_cutoff_date(spark):
    profile_df = profiling.build_scoped_profiles(
        make_histories(spark, [1, 1, 10]).daily(), FIRST_DATE + timedelta(2)
    )
    actual = collect_sorted_rows(
        profile_df, "profile_scope", "total_days", "mean_sales"
    )
    assert actual == [("full", 3, 4), ("pre_test", 2, 1)]


def test_cleaning_before_cutoff_does_not_leak_future_data_into_profile(spark):
    pre_cutoff = [0, 1, 2, 3, 30]
    histories = make_histories(
        spark, pre_cutoff + [1] * 9, pre_cutoff + [40] * 9
    ).before(FIRST_DATE + timedelta(5))
    low_row, high_row = profiling.build_series_profile(
        cleaning.clean_sales(histories).daily(), "pre_test"
    ).collect()
    assert low_row[1:] == high_row[1:]
