"""Data preparation steps, each run end to end from the raw tables to its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from demandprep.operators import features
from demandprep.operators.tables import take_top_n, union_all
from demandprep.plans import acceptance, steps
from demandprep.plans.outputs import (
    CALENDAR_FEATURES,
    CLEAN,
    DAILY_SALES,
    FEATURES,
    FOLDS,
    SAMPLING_PROFILE,
    OutputFolder,
)
from demandprep.plans.preparation import Preparation
from demandprep.queries.common import (
    load_clean_histories,
    load_clean_sales,
    build_sample_features,
    get_first_series,
    get_output_folder,
    build_pre_test_profile,
)
from demandprep.schemas import DAY_KEY
from demandprep.settings import RunSettings, SplitSettings
from demandprep.sources.inputs import ParquetInputs


def clean_sales_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily table with short gaps filled, outliers capped and prices forward-filled."""
    return _prepare_clean_table(spark, data_dir, output_dir).read(CLEAN)


def calendar_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table with weekday, holiday, weekend and SNAP (food benefit) flags."""
    outputs = _prepare_clean_table(spark, data_dir, output_dir)
    steps.write_calendar_features(outputs)
    return outputs.read(CALENDAR_FEATURES)


def model_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the forecasting features: calendar flags, rolling means of prior days and lags."""
    outputs = _prepare_clean_table(spark, data_dir, output_dir)
    steps.write_features(outputs)
    return outputs.read(FEATURES)


def series_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile and classify each series over the pre-test and full periods, and write both profiles."""
    outputs = _prepare_daily_sales(spark, data_dir, output_dir)
    steps.write_profiles(outputs, DAILY_SALES)
    return union_all(map(outputs.read, steps.PROFILE_OUTPUTS.values()))


def stratified_series_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Draw and write a stratified sample of 25 intermittent and 75 regular series."""
    outputs = get_output_folder(spark, output_dir)
    outputs.write(
        SAMPLING_PROFILE, build_pre_test_profile(load_clean_sales(spark, data_dir))
    )
    return steps.write_selection(outputs)


def walk_forward_folds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the expanding-window backtest folds defined by the default split settings."""
    outputs = _prepare_daily_sales(spark, data_dir, output_dir)
    steps.write_folds(outputs, SplitSettings.default(), DAILY_SALES)
    return outputs.read(FOLDS)


def prepare_all(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all steps, and report each output's size, control total and validity."""
    preparation = Preparation(
        ParquetInputs(spark, data_dir), get_output_folder(spark, output_dir)
    )
    preparation.run()
    return preparation.report()


def acceptance_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RunSettings = RunSettings(),
) -> DataFrame:
    """Validate all rows of the features, profile, selection and folds in ``output_dir``.

    Existing outputs are not modified, and a missing output is an error. If ``output_dir`` is None, the
    pipeline is run first and its outputs are validated.
    """
    tables = ParquetInputs(spark, data_dir)
    outputs = get_output_folder(spark, output_dir)
    if output_dir is None:
        Preparation(tables, outputs, settings).run()
    return acceptance.acceptance_checks(tables, outputs, settings)


def output_inspection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the features and both profiles, and report each column's data type and non-null count."""
    outputs = get_output_folder(spark, output_dir)
    outputs.write(
        FEATURES,
        features.build_features_from_histories(load_clean_histories(spark, data_dir)),
    )
    steps.write_profiles(outputs, FEATURES)
    return acceptance.inspect_outputs(outputs)


def feature_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 10
) -> DataFrame:
    """Return the first ``num_rows`` rows of the feature table, ordered by item, store and date.

    Every series has at least one row, so features are only needed for the first ``num_rows`` series.
    """
    tables = ParquetInputs(spark, data_dir)
    return take_top_n(
        build_sample_features(tables, get_first_series(tables, num_rows)),
        DAY_KEY,
        num_rows,
        "row_no",
    )


def _prepare_clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> OutputFolder:
    outputs = get_output_folder(spark, output_dir)
    steps.write_clean(ParquetInputs(spark, data_dir), outputs)
    return outputs


def _prepare_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> OutputFolder:
    outputs = get_output_folder(spark, output_dir)
    steps.write_daily_sales(load_clean_sales(spark, data_dir), outputs)
    return outputs
