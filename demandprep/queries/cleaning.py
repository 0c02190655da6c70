"""Long-format raw data, cleaning variants and cleaning diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandprep.operators import cleaning, diagnostics, prices
from demandprep.operators.histories import BY_DAY_SUFFIX, SALES
from demandprep.operators.joins import broadcast_if_small
from demandprep.operators.profiling import filter_by_demand_type
from demandprep.operators.tables import filter_by_values
from demandprep.queries.common import load_raw_histories, raw_sales
from demandprep.schemas import SERIES_KEY, SERIES_LABELS
from demandprep.settings import INTERMITTENT, TEST_START, CleanSettings
from demandprep.sources.inputs import ParquetInputs


def sales_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide sales table to one row per series and day, keeping the hierarchy columns."""
    return (
        ParquetInputs(spark, data_dir).sales.melt().select(*SERIES_LABELS, "d", "sales")
    )


def raw_joined_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw daily sales with hierarchy columns, joined to the calendar and weekly prices."""
    return cleaning.build_raw_panel(load_raw_histories(spark, data_dir))


def clean_keep_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill and cap sales, leaving zeros unchanged to preserve intermittent demand."""
    settings = CleanSettings(keep_zeros=True)
    raw_histories = raw_sales(spark, data_dir).with_columns(
        {"raw_sales" + BY_DAY_SUFFIX: F.col(SALES)}
    )
    clean_histories = cleaning.cap_outliers(
        cleaning.forward_fill_gaps(raw_histories, settings), settings
    )
    return clean_histories.daily().select("date", *SERIES_KEY, "raw_sales", "sales")


def state_demand_slice(
    spark: SparkSession,
    data_dir: str,
    state: str = "CA",
    demand_type: str = INTERMITTENT,
) -> DataFrame:
    """Return cleaned daily sales and prices for the given state and demand type."""
    inputs = ParquetInputs(spark, data_dir)
    state_histories = inputs.histories().transform(
        lambda df: filter_by_values(df, state_id=state)
    )
    stores_df = (
        filter_by_values(inputs.sales.series(), state_id=state)
        .select("store_id")
        .distinct()
    )
    state_prices_df = inputs.prices.join(
        broadcast_if_small(stores_df), "store_id", "left_semi"
    )
    filtered_histories = filter_by_demand_type(
        cleaning.clean_sales(state_histories), demand_type, TEST_START
    )
    priced_histories = prices.with_prices(
        filtered_histories, state_prices_df, carry_forward=True
    )
    return cleaning.build_clean_table(priced_histories).select(
        "date", *SERIES_KEY, "sales", "sell_price"
    )


def missing_after_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing sales values per store before and after the three-day forward fill."""
    return diagnostics.count_missing_after_fill(
        raw_sales(spark, data_dir), ["store_id"]
    )


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' quartiles and IQR fences, and count the days outside the fences."""
    return diagnostics.compute_outlier_fences(raw_sales(spark, data_dir))


def cap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the impact of outlier capping per store and category, including zeros made positive."""
    return diagnostics.measure_cap_impact(
        raw_sales(spark, data_dir), ["store_id", "cat_id"]
    )


def sales_gap_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all runs of missing sales, and runs of zero sales lasting at least four weeks."""
    return diagnostics.find_gap_runs(raw_sales(spark, data_dir))


def store_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when all of a store's sales are missing, and count the forward-filled days."""
    inputs = ParquetInputs(spark, data_dir)
    return diagnostics.find_store_outages(inputs.sales.melt(), inputs.days)


def price_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each series' missing prices by cause and sum the units sold without a price."""
    return prices.compute_price_coverage(load_raw_histories(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all price changes, to help assess whether prices can be forward-filled."""
    return prices.find_price_changes(ParquetInputs(spark, data_dir).prices)
