"""Backtest fold datasets and the baseline forecasts that models are benchmarked against."""

from pyspark.sql import DataFrame, SparkSession

from demandprep.models.baselines import score_baselines
from demandprep.models.hierarchy import compute_hierarchy_errors
from demandprep.operators import cleaning, features, folds, sampling
from demandprep.operators.exploration import compute_correlations
from demandprep.operators.prices import with_prices
from demandprep.operators.profiling import with_demand_type
from demandprep.plans.backtest import FoldDatasets, write_backtest_set
from demandprep.queries.common import (
    load_clean_histories,
    load_clean_sales,
    build_default_folds,
    get_output_folder,
    build_pre_test_profile,
)
from demandprep.schemas import PREDICTORS
from demandprep.session import checkpointed
from demandprep.settings import TEST_START, SplitSettings
from demandprep.sources.inputs import ParquetInputs


def fold_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each fold to detect test periods with little or no data."""
    inputs = ParquetInputs(spark, data_dir)
    daily_counts_df = folds.cells_per_date(inputs.sales.series(), inputs.days)
    return folds.fold_sizes(build_default_folds(inputs.days), daily_counts_df)


def fold_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write separately readable train and test sets for each fold and return summary statistics."""
    clean_histories = load_clean_histories(spark, data_dir)
    datasets = FoldDatasets(get_output_folder(spark, output_dir))
    datasets.write(
        features.build_features_from_histories(clean_histories),
        build_default_folds(clean_histories.days),
    )
    return datasets.summary()


def selected_backtest_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature histories of the sampled series, with each day's fold assignment."""
    inputs = ParquetInputs(spark, data_dir)
    clean_histories = cleaning.clean_sales(inputs.histories()).checkpointed()
    sample_df = sampling.draw_stratified_sample(
        checkpointed(build_pre_test_profile(clean_histories))
    )

    def filter_to_sample(df: DataFrame) -> DataFrame:
        return sampling.join_sample(df, sample_df, "left_semi")

    priced_histories = with_prices(
        clean_histories.transform(filter_to_sample),
        filter_to_sample(inputs.prices),
        carry_forward=True,
    )
    output_folder = get_output_folder(spark, output_dir)
    return write_backtest_set(
        output_folder,
        features.build_features_from_histories(priced_histories),
        sample_df,
        build_default_folds(inputs.days),
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's correlation with sales per category, before the test period."""
    features_df = features.build_features_from_histories(
        load_clean_histories(spark, data_dir).before(TEST_START), extra=["cat_id"]
    )
    return compute_correlations(features_df, "cat_id", PREDICTORS, "sales")


def horizon_safe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each fold's test rows using only sales known at the forecast origin."""
    return features.build_horizon_safe_features(
        load_clean_sales(spark, data_dir), SplitSettings.default()
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline forecast errors per fold and demand type."""
    split = SplitSettings.default()
    classified_histories = with_demand_type(
        load_clean_sales(spark, data_dir), split.test_start
    )
    features_df = features.build_horizon_safe_features(
        classified_histories, split, extra=["demand_type"]
    )
    return score_baselines(features_df, ["fold", "demand_type"])


def hierarchy_forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baselines' revenue-weighted RMSSE per fold at all 12 hierarchy levels."""
    return compute_hierarchy_errors(
        load_clean_histories(spark, data_dir), SplitSettings.default()
    )
