"""Loaders and helpers shared across queries, using the default settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandprep.operators import cleaning, features, folds, profiling
from demandprep.operators.days import DayAxis
from demandprep.operators.histories import Histories
from demandprep.operators.prices import with_prices
from demandprep.operators.sampling import join_sample
from demandprep.plans.outputs import OutputFolder
from demandprep.schemas import SERIES_KEY
from demandprep.session import checkpointed, resolve_work_dir
from demandprep.settings import PRE_TEST, TEST_START, SplitSettings
from demandprep.sources.inputs import ParquetInputs
from demandprep.sources.storage import Location


def raw_sales(spark: SparkSession, data_dir: str) -> Histories:
    """Load raw sales histories."""
    return ParquetInputs(spark, data_dir).histories()


def load_raw_histories(spark: SparkSession, data_dir: str) -> Histories:
    """Load raw sales histories joined with raw prices."""
    inputs = ParquetInputs(spark, data_dir)
    return with_prices(inputs.histories(), inputs.prices, carry_forward=False)


def load_clean_sales(spark: SparkSession, data_dir: str) -> Histories:
    """Load sales with gaps forward-filled and outliers capped."""
    return cleaning.clean_sales(raw_sales(spark, data_dir))


def load_clean_histories(spark: SparkSession, data_dir: str) -> Histories:
    """Load forward-filled, outlier-capped sales joined with forward-filled prices."""
    inputs = ParquetInputs(spark, data_dir)
    return cleaning.clean_histories(inputs.histories(), inputs.prices)


def get_first_series(inputs: ParquetInputs, count: int) -> DataFrame:
    """Return the first ``count`` series keys, ordered by item and store."""
    return checkpointed(
        inputs.sales.series().select(*SERIES_KEY).orderBy(*SERIES_KEY).limit(count)
    )


def load_sample_raw_sales(inputs: ParquetInputs, sample_df: DataFrame) -> Histories:
    """Load raw sales for the sampled series, including the columns of ``sample_df``."""
    return inputs.histories().transform(lambda df: join_sample(df, sample_df))


def build_sample_features(
    inputs: ParquetInputs, sample_df: DataFrame, extra: Sequence[str] = ()
) -> DataFrame:
    """Build features for the sampled series, filtering before cleaning and the price join."""
    raw_histories = load_sample_raw_sales(inputs, sample_df)
    clean_histories = cleaning.clean_histories(
        raw_histories, join_sample(inputs.prices, sample_df, "left_semi")
    )
    return features.build_features_from_histories(clean_histories, extra=extra)


def build_pre_test_profile(clean_histories: Histories) -> DataFrame:
    """Profile each series using only the days before the test period."""
    return profiling.build_series_profile(
        clean_histories.daily(), PRE_TEST, TEST_START, position=F.col("day_no")
    )


def build_default_folds(days: DayAxis) -> DataFrame:
    """Build walk-forward folds over ``days`` with the default split settings."""
    return folds.walk_forward_folds(days.table("date"), SplitSettings.default())


def get_output_location(spark: SparkSession, output_dir: str | None) -> Location:
    """Return the location a query writes its results to."""
    return Location(spark, resolve_work_dir(spark, output_dir))


def get_output_folder(spark: SparkSession, output_dir: str | None) -> OutputFolder:
    """Return the folder a query writes preparation pipeline outputs to."""
    return OutputFolder(spark, resolve_work_dir(spark, output_dir))
