"""Queries over the series profiles and the stratified sample drawn from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandprep.operators import cleaning, distributions, profiling, sampling
from demandprep.operators.histories import Histories
from demandprep.queries.common import (
    load_clean_histories,
    load_clean_sales,
    build_sample_features,
    get_first_series,
    build_pre_test_profile,
    raw_sales,
    load_sample_raw_sales,
)
from demandprep.schemas import SERIES_KEY
from demandprep.session import checkpointed
from demandprep.settings import LAGS, ROLLING_WINDOWS, TEST_START
from demandprep.sources.inputs import ParquetInputs


def demand_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regular and intermittent series in each profile, and those eligible for sampling."""
    return profiling.count_demand_types(
        _build_scoped_profiles(load_clean_sales(spark, data_dir))
    )


def profile_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 20
) -> DataFrame:
    """Return the first ``num_rows`` rows of each profile in key order, profiling only those series."""
    tables = ParquetInputs(spark, data_dir)
    clean_histories = cleaning.clean_sales(
        load_sample_raw_sales(tables, get_first_series(tables, num_rows))
    )
    return profiling.preview_profiles(_build_scoped_profiles(clean_histories), num_rows)


def demand_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-category drift in demand type and level between the pre-test and full periods."""
    return profiling.compute_demand_type_drift(
        load_clean_sales(spark, data_dir).daily(), TEST_START, "cat_id"
    )


def profile_without_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pre-test profile with outlier fences also fitted on pre-test data only."""
    return build_pre_test_profile(
        cleaning.clean_sales(raw_sales(spark, data_dir).before(TEST_START))
    )


def profile_since_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pre-test profile from each series' first priced day, excluding series with no price.

    Pre-launch zeros can cause a regular series to be misclassified as intermittent.
    """
    post_launch_df = (
        load_clean_histories(spark, data_dir).daily().dropna(subset=["sell_price"])
    )
    return profiling.build_series_profile(
        post_launch_df, "since_launch", TEST_START, position=F.col("day_no")
    )


def series_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a variability tertile, volume tertile and stratum to each series eligible for sampling."""
    return sampling.assign_strata(
        checkpointed(build_pre_test_profile(load_clean_sales(spark, data_dir)))
    )


def stratum_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate sample quotas across strata, and flag the stratum that takes the rounding remainder."""
    return sampling.allocate_quotas(series_strata(spark, data_dir))


def sample_representativeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stratified sample with the full population for each demand type."""
    profile = checkpointed(build_pre_test_profile(load_clean_sales(spark, data_dir)))
    return sampling.measure_representativeness(
        profile, sampling.draw_stratified_sample(profile)
    )


def approx_tertile_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the tertile edges that define the strata in a single pass."""
    return distributions.approx_tertile_edges(
        build_pre_test_profile(load_clean_sales(spark, data_dir))
    )


def random_series_histories(
    spark: SparkSession, data_dir: str, num_series: int = 10
) -> DataFrame:
    """Return the full feature histories of ``num_series`` randomly sampled series, for spot checks."""
    tables = ParquetInputs(spark, data_dir)
    features_df = build_sample_features(
        tables,
        sampling.sample_random_series(tables.sales.series(), num_series),
        ["draw_no"],
    )
    return features_df.select(
        "draw_no", "date", *SERIES_KEY, "sales", "sell_price", *ROLLING_WINDOWS, *LAGS
    )


def _build_scoped_profiles(clean_histories: Histories) -> DataFrame:
    return profiling.build_scoped_profiles(
        clean_histories.daily(), TEST_START, position=F.col("day_no")
    )
