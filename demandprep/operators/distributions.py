"""Histograms and approximate (sketch-based) statistics for distributions too large to collect."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.functions import arrays
from demandprep.operators.histories import SALES, Histories
from demandprep.operators.sampling import TERTILE_COLUMNS, TERTILES, filter_sampleable
from demandprep.operators.tables import (
    aggregate_to_rows,
    filter_positive,
    record,
    union_with_label,
)
from demandprep.schemas import BIGINT, DOUBLE, INT, build_schema
from demandprep.session import checkpointed, create_small_df

NUM_BINS = 50
LOG_DEPTHS = (1, 2)
HISTOGRAM_SCHEMA = build_schema(bin=INT, bin_start=DOUBLE, bin_end=DOUBLE, cells=BIGINT)

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# 2^14 HyperLogLog registers give distinct counts with a standard error of about 0.8%.
HLL_LOG_REGISTERS = 14


def count_positive_values(cells: DataFrame) -> DataFrame:
    """Count the ``cells`` per positive sales ``value``. The result is checkpointed for reuse by the histograms."""
    grouped = filter_positive(cells, "sales").groupBy(F.col("sales").alias("value"))
    return checkpointed(grouped.agg(F.count("*").alias("cells")))


def compute_histogram(value_counts: DataFrame, num_bins: int = NUM_BINS) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum ``value``, including empty bins.

    Bins are left-closed and right-open, except the last, which is closed. Empty input yields no bins.
    """
    spark = value_counts.sparkSession
    low, high = value_counts.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return create_small_df(spark, [], HISTOGRAM_SCHEMA)
    if low == high:
        low, high = low - 0.5, high + 0.5
    width = (Fraction(high) - Fraction(low)) / num_bins
    edges = arrays.array_literal(
        [_round_up_to_double(Fraction(low) + n * width) for n in range(num_bins + 1)],
        "double",
    )
    bin_number = F.size(F.filter(edges, lambda edge: edge <= F.col("value")))
    empty_bins = create_small_df(
        spark,
        [(n + 1, 0) for n in range(num_bins)],
        build_schema(bin=INT, cells=BIGINT),
    )
    return (
        value_counts.select(F.least(bin_number, F.lit(num_bins)).alias("bin"), "cells")
        .unionByName(empty_bins)
        .groupBy("bin")
        .agg(F.sum("cells").alias("cells"))
        .withColumns(
            {
                "bin_start": F.get(edges, F.col("bin") - 1),
                "bin_end": F.get(edges, "bin"),
            }
        )
        .select(*HISTOGRAM_SCHEMA.names)
    )


def compute_log_histograms(
    value_counts: DataFrame,
    depths: Sequence[int] = LOG_DEPTHS,
    num_bins: int = NUM_BINS,
) -> DataFrame:
    """Compute one histogram per ``depth``, after applying ``ln(1 + x)`` that many times."""

    def apply_log1p(depth: int) -> Column:
        return F.log1p(apply_log1p(depth - 1)) if depth else F.col("value")

    by_depth = {
        depth: compute_histogram(
            value_counts.withColumn("value", apply_log1p(depth)), num_bins
        )
        for depth in depths
    }
    return union_with_label("depth", by_depth)


def approx_sales_quantiles(
    cells: DataFrame, by: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of positive sales per group. Only one sketch per task is shuffled."""
    estimates = F.percentile_approx(
        "sales", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    records = (
        record(
            percentile=percentile,
            positive_cells=F.count("*"),
            estimate=F.get(estimates, index),
        )
        for index, percentile in enumerate(percentiles)
    )
    return aggregate_to_rows(filter_positive(cells, "sales"), records, [by])


def approx_tertile_edges(profile: DataFrame) -> DataFrame:
    """Estimate the boundaries between the sampling strata in a single pass over the profile."""
    probabilities = [float(tertile) for tertile in TERTILES]
    records = (
        record(
            measure=measure,
            edge_no=index + 1,
            series_count=F.count("*"),
            edge=F.get(
                F.percentile_approx(measure, probabilities, QUANTILE_ACCURACY), index
            ),
        )
        for measure in TERTILE_COLUMNS
        for index in range(len(probabilities))
    )
    return filter_positive(
        aggregate_to_rows(filter_sampleable(profile), records), "series_count"
    )


def approx_count_selling_items(raw_histories: Histories, by: str) -> DataFrame:
    """Estimate the number of distinct items sold per group and month. Month 0 is the whole year.

    Each series is added to a sketch once per month; a yearly sketch is the union of the monthly ones.
    """
    with_counts = raw_histories.with_columns(
        {"sold": arrays.prefix_counts(F.col(SALES), lambda sales: sales > 0)}
    )
    first_day = raw_histories.days.date_at(F.col("day_no"))
    monthly_df = with_counts.by_period(raw_histories.days.months()).select(
        by,
        "item_id",
        F.year(first_day).alias("year"),
        F.month(first_day).alias("month"),
        F.expr("sold[day_no + days] - sold[day_no]").alias("selling_cells"),
    )
    selling_cells = F.sum("selling_cells").alias("selling_cells")
    # Hash the id first, because the sketch would skip an empty id.
    item_sketch = F.hll_sketch_agg(F.xxhash64("item_id"), HLL_LOG_REGISTERS)
    return (
        filter_positive(monthly_df, "selling_cells")
        .groupBy(by, "year", "month")
        .agg(selling_cells, item_sketch.alias("items"))
        .withColumn("month", F.explode(F.array("month", F.lit(0))))
        .groupBy(by, "year", "month")
        .agg(
            selling_cells,
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("selling_items"),
        )
    )


def _round_up_to_double(exact: Fraction) -> float:
    """Return the smallest double >= ``exact``, so that comparisons against it remain exact."""
    nearest = float(exact)
    return nearest if nearest >= exact else math.nextafter(nearest, math.inf)
