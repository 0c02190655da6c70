"""Gap filling and outlier capping for series histories, and builders for the raw and clean daily tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandprep import schemas
from demandprep.functions import arrays
from demandprep.functions.calendar import inclusive_days
from demandprep.operators import windows
from demandprep.operators.days import DayAxis
from demandprep.operators.histories import SALES, Histories
from demandprep.operators.joins import join_calendar
from demandprep.operators.prices import join_prices, with_prices
from demandprep.operators.tables import conform_to_schema
from demandprep.session import saved, get_task_count_for_rows
from demandprep.settings import SNAP_FLAGS, CleanSettings

CLEAN_CALENDAR_COLUMNS = [
    "wm_yr_wk",
    "weekday",
    "month",
    "event_name_1",
    *SNAP_FLAGS.values(),
]


def forward_fill_gaps(
    histories: Histories, settings: CleanSettings = CleanSettings()
) -> Histories:
    """Forward-fill up to ``fill_limit`` days of each gap; leading gaps remain null."""
    return histories.with_columns(
        {SALES: arrays.fill_forward(F.col(SALES), settings.fill_limit)}
    )


def with_outlier_fences(
    histories: Histories, settings: CleanSettings = CleanSettings()
) -> Histories:
    """Add ``fences``: the quartiles of each series' positive sales and the resulting IQR bounds."""
    training_sales = histories.sales_before(settings.fit_before)
    return histories.with_columns(
        {"fences": arrays.fit_iqr_fences(training_sales, settings.fence_width)}
    )


def cap_outliers(
    histories: Histories, settings: CleanSettings = CleanSettings()
) -> Histories:
    """Clip sales to each series' IQR fences and round them; series with no positive sales are unchanged."""
    capped = arrays.clip_outliers(F.col(SALES), F.col("fences"), settings.keep_zeros)
    with_fences = with_outlier_fences(histories, settings)
    return with_fences.transform(lambda df: df.withColumn(SALES, capped).drop("fences"))


def clean_sales(
    histories: Histories, settings: CleanSettings = CleanSettings()
) -> Histories:
    """Forward-fill gaps, cap outliers, then cast to 32-bit floats, the storage type of clean sales."""
    capped = cap_outliers(forward_fill_gaps(histories, settings), settings)
    return capped.with_columns({SALES: F.col(SALES).cast("array<float>")})


def clean_histories(
    histories: Histories,
    prices_df: DataFrame,
    settings: CleanSettings = CleanSettings(),
) -> Histories:
    """Clean the sales and add forward-filled prices."""
    return with_prices(clean_sales(histories, settings), prices_df, carry_forward=True)


def build_clean_table(cleaned_histories: Histories) -> DataFrame:
    """Build the 13-column daily table from cleaned histories."""
    return conform_to_schema(
        cleaned_histories.daily(*CLEAN_CALENDAR_COLUMNS), schemas.CLEAN
    )


def clean_daily_rows(
    sales_df: DataFrame,
    days: DayAxis,
    prices_df: DataFrame,
    settings: CleanSettings = CleanSettings(),
) -> DataFrame:
    """Build the clean table from long-format sales, where each series has its own date range.

    ``sales_df`` must be unique per series and ``date``, and have ``state_id`` and ``sales``. Dates absent from a
    series count as missing values. The partition count scales with the date ranges to bound each task's sort.
    """
    sales_df = saved(sales_df.select(*schemas.DAY_KEY, "state_id", "sales"))
    spans_df = sales_df.groupBy(*schemas.SERIES_KEY).agg(
        inclusive_days(F.min("date"), F.max("date")).alias("days")
    )
    num_partitions = get_task_count_for_rows(
        sales_df.sparkSession, spans_df.agg(F.sum("days")).first()[0] or 0
    )
    dense_df = windows.insert_missing_dates(
        sales_df.repartition(num_partitions, *schemas.SERIES_KEY), ["state_id"]
    )
    cleaned_df = (
        join_calendar(dense_df, days, *CLEAN_CALENDAR_COLUMNS, on="date")
        .transform(join_prices, prices_df, days, num_partitions)
        .transform(windows.ffill, "sales", settings.fill_limit)
        .transform(windows.cap_outliers, "sales", settings)
        .transform(windows.ffill, "sell_price")
    )
    return conform_to_schema(cleaned_df, schemas.CLEAN)


def build_raw_panel(priced_histories: Histories) -> DataFrame:
    """Build one row per series and day with raw sales, series labels, calendar columns and the weekly price."""
    calendar_columns = [
        name for name in schemas.CALENDAR.names if name not in ("d", "date")
    ]
    daily_df = priced_histories.daily("d", *calendar_columns)
    return daily_df.select(
        *schemas.SERIES_LABELS, "d", "sales", "date", *calendar_columns, "sell_price"
    )
