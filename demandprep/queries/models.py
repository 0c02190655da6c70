"""Per-series, per-product-group and global demand models."""

from pyspark.sql import DataFrame, SparkSession

from demandprep.models import (
    elasticity,
    linear,
    occurrence,
    seasonal,
    segments,
    selection,
    smoothing,
)
from demandprep.operators import cleaning, sampling
from demandprep.operators.features import build_features_from_histories
from demandprep.operators.profiling import filter_by_demand_type, with_demand_type
from demandprep.queries.common import (
    load_clean_histories,
    load_clean_sales,
    build_default_folds,
    get_output_location,
    build_pre_test_profile,
    load_raw_histories,
)
from demandprep.session import checkpointed
from demandprep.settings import INTERMITTENT, TEST_START, SplitSettings
from demandprep.sources.formats import parquet_sink, write_and_reload
from demandprep.sources.inputs import ParquetInputs


def smoothed_demand_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' pre-test level using exponential smoothing with the best-fitting alpha."""
    return smoothing.fit_smoothed_levels(
        load_clean_sales(spark, data_dir).before(TEST_START)
    )


def intermittent_demand_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily demand rate of each intermittent series using Croston's method."""
    clean_histories = load_clean_sales(spark, data_dir).before(TEST_START)
    return smoothing.compute_croston_rates(
        filter_by_demand_type(clean_histories, INTERMITTENT, TEST_START)
    )


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit weekday, month and holiday effects for each product group."""
    tables = ParquetInputs(spark, data_dir)
    return seasonal.fit_seasonal_factors(tables.sales.melt(), tables.days, "dept_id")


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of weekly demand for each product group."""
    return elasticity.price_elasticity(load_raw_histories(spark, data_dir), "dept_id")


def linear_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a linear model for each fold, and evaluate it on the fold's test window."""
    clean_histories = load_clean_histories(spark, data_dir).checkpointed()
    folds = checkpointed(build_default_folds(clean_histories.days))
    models = linear.fit_per_fold(build_features_from_histories(clean_histories), folds)
    linear.write_fold_weights(
        models, get_output_location(spark, output_dir) / "fold_weights"
    )
    return linear.score_per_fold(
        models, build_features_from_histories(clean_histories, since=TEST_START), folds
    )


def global_demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a global model across all series, and forecast each day of the test period."""
    clean_histories = load_clean_histories(spark, data_dir).checkpointed()
    folder = get_output_location(spark, output_dir) / "global_forecast"
    train_mean = linear.train_global_forecast(
        build_features_from_histories(clean_histories), TEST_START, folder
    )
    forecasts = linear.global_forecast(
        build_features_from_histories(clean_histories, since=TEST_START), folder
    )
    linear.report_forecast_errors(forecasts, train_mean, folder)
    return forecasts.drop("lag_7")


def sale_probability(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model of each series' daily sale probability, and predict on the test period."""
    raw_histories = load_raw_histories(spark, data_dir).checkpointed()
    folder = get_output_location(spark, output_dir) / "sale_probability"
    train_df = occurrence.build_occurrence_features(raw_histories.before(TEST_START))
    train_positive_rate = occurrence.train_sale_probability_model(train_df, folder)
    predictions = occurrence.predict_sale_probabilities(
        occurrence.build_occurrence_features(raw_histories, TEST_START), folder
    )
    occurrence.report_probability_metrics(predictions, train_positive_rate, folder)
    return predictions


def series_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the series into six segments by profile, and write the segment centroids."""
    profile = checkpointed(build_pre_test_profile(load_clean_sales(spark, data_dir)))
    segmented_df = segments.assign_segments(segments.compute_z_scores(profile))
    centroids_location = get_output_location(spark, output_dir) / "segment_centres"
    parquet_sink(segments.segment_centres(segmented_df), centroids_location.path)
    return segmented_df


def forecast_model_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the best forecasting method per demand type on the sample, and forecast all series.

    Candidates are smoothing methods and a regression on planned prices and calendar features. Selection
    uses all folds but the last, which is held out to report the error. Writes the candidate scores and
    the selected models, and returns the forecast for the next 14 days.
    """
    tables = ParquetInputs(spark, data_dir)
    split = SplitSettings.default()
    folder = get_output_location(spark, output_dir)
    clean_histories = cleaning.clean_sales(tables.histories().spread())
    series = with_demand_type(clean_histories, split.test_start).checkpointed()
    sample_df = sampling.draw_stratified_sample(
        checkpointed(build_pre_test_profile(series))
    )

    def filter_to_sample(df: DataFrame) -> DataFrame:
        return sampling.join_sample(df, sample_df, "left_semi")

    scores = selection.score_candidates(
        series.transform(filter_to_sample), split, filter_to_sample(tables.prices)
    )
    scores = write_and_reload(scores, (folder / "candidate_scores").path)
    best_models = write_and_reload(
        selection.select_best_candidates(scores), (folder / "chosen_models").path
    )
    return selection.forecast_all_series(
        series, best_models, split.horizon, tables.prices
    )
