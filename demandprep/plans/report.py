"""Build and write all exploratory analysis tables from a single snapshot of the input."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandprep import schemas
from demandprep.operators import distributions, exploration
from demandprep.operators.cleaning import build_raw_panel
from demandprep.operators.histories import Histories
from demandprep.operators.prices import price_trend, with_prices
from demandprep.operators.tables import union_with_label
from demandprep.session import checkpointed, run_concurrently, create_small_df
from demandprep.sources.formats import parquet_scan, parquet_sink
from demandprep.sources.inputs import RawInputs
from demandprep.sources.storage import Location

# Maps each table included in the headline metrics to its (label column, value column).
HEADLINE_COLUMNS = {
    "missing_share": ("column_name", "missing_pct"),
    "zero_share_by_store": ("store_id", "zero_pct"),
    "sales_histogram": ("bin", "cells"),
    "mean_by_month": ("month", "mean_sales"),
    "mean_by_wday": ("wday", "mean_sales"),
    "weekend_lift": ("cat_id", "lift_pct"),
    "event_ranking": ("event_name", "mean_sales"),
    "snap_lift": ("state_id", "lift_pct"),
    "price_trend": ("date", "mean_price"),
}
TABLE_SHAPES_SCHEMA = schemas.build_schema(
    table=schemas.STRING, row_count=schemas.BIGINT, column_count=schemas.INT
)

log = logging.getLogger(__name__)


def write_exploration_report(inputs: RawInputs, output_location: Location) -> DataFrame:
    """Write the report tables to ``output_location`` and return the headline metrics.

    Existing tables are overwritten. Sales and prices are read once and checkpointed, so all tables
    reflect the same input.
    """
    spark = output_location.spark
    snapshot = with_prices(
        inputs.histories(), inputs.prices, carry_forward=False
    ).checkpointed()
    tables = _build_report_tables(snapshot) | {
        "table_shapes": _compute_table_shapes(inputs, snapshot)
    }
    write_tasks = (
        partial(parquet_sink, df, (output_location / name).path)
        for name, df in tables.items()
    )
    run_concurrently(spark, *write_tasks)
    headline_metrics = {
        name: parquet_scan(
            spark, (output_location / name).path, tables[name].schema
        ).select(
            F.col(label_col).cast("string").alias("label"),
            F.col(value_col).cast("double").alias("value"),
        )
        for name, (label_col, value_col) in HEADLINE_COLUMNS.items()
    }
    return union_with_label("section", headline_metrics)


def _build_report_tables(priced_histories: Histories) -> dict[str, DataFrame]:
    daily_df = priced_histories.daily("d")
    totals_df, value_counts = run_concurrently(
        daily_df.sparkSession,
        lambda: checkpointed(
            exploration.aggregate_daily_totals(
                daily_df, priced_histories.days, ["state_id", "cat_id"]
            )
        ),
        lambda: distributions.count_positive_values(daily_df),
    )
    return {
        "missing_share": exploration.missing_share(priced_histories),
        "zero_share_by_store": exploration.compute_zero_share(daily_df, "store_id"),
        "sales_histogram": distributions.compute_histogram(value_counts),
        "log_sales_histograms": distributions.compute_log_histograms(value_counts),
        "mean_by_month": exploration.mean_sales_by_group(totals_df, "month"),
        "mean_by_wday": exploration.mean_sales_by_group(totals_df, "wday"),
        "month_by_category": exploration.pivot_mean_sales(
            totals_df, "cat_id", "month", exploration.MONTHS
        ),
        "wday_by_category": exploration.pivot_mean_sales(
            totals_df, "cat_id", "wday", exploration.WDAYS
        ),
        "weekend_lift": exploration.weekend_lift(totals_df, "cat_id"),
        "event_ranking": exploration.event_ranking(totals_df),
        "snap_lift": exploration.snap_lift(totals_df),
        "price_trend": price_trend(daily_df),
    }


def _compute_table_shapes(inputs: RawInputs, priced_histories: Histories) -> DataFrame:
    series_count = priced_histories.frame.count()
    shapes = [
        ("sales", series_count, len(inputs.sales.frame.columns)),
        (
            "calendar",
            len(priced_histories.days.whole_calendar()),
            len(inputs.calendar.columns),
        ),
        ("prices", inputs.prices.count(), len(inputs.prices.columns)),
        (
            "joined",
            series_count * len(priced_histories.days),
            len(build_raw_panel(priced_histories).columns),
        ),
    ]
    for shape in shapes:
        log.info("%s: %d rows, %d columns", *shape)
    return create_small_df(
        priced_histories.frame.sparkSession, shapes, TABLE_SHAPES_SCHEMA
    )
