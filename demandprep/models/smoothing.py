"""Exponential smoothing of single series."""

from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.functions import arrays
from demandprep.operators.histories import SALES, Histories
from demandprep.operators.tables import record
from demandprep.schemas import BIGINT, DOUBLE, SERIES_KEY, STRING, build_schema

ALPHAS = (0.05, 0.1, 0.2, 0.3, 0.5)
CROSTON_ALPHA = 0.1
# Sums of squared errors this close, relatively or absolutely, are a tie.
TIE_TOLERANCE = 1e-9
BEST_FITS_SCHEMA = build_schema(
    item_id=STRING,
    store_id=STRING,
    observed=BIGINT,
    alpha=DOUBLE,
    final_level=DOUBLE,
    rmse=DOUBLE,
)


def smooth_exponentially(values: Column, alpha: Column) -> Column:
    """The level after smoothing values without nulls, starting at the first; null without any."""

    def step(level: Column, value: Column) -> Column:
        return F.coalesce(level + alpha * (value - level), value)

    return F.aggregate(values, F.lit(None).cast("double"), step)


def smooth_croston(sales: Column, alpha: Column) -> Column:
    """Croston's method: smooth the sizes of sales and the waits between them separately.

    Gives a struct of ``sale_days``, ``smoothed_size``, ``smoothed_wait`` and ``daily_rate``.
    """

    def estimate(sale_days: Column) -> Column:
        def wait(day: Column, index: Column) -> Column:
            return day - F.coalesce(F.get(sale_days, index - 1), F.lit(-1))

        size = smooth_exponentially(F.filter(sales, lambda value: value > 0), alpha)
        waited = smooth_exponentially(F.transform(sale_days, wait), alpha)
        return arrays.let(
            F.array(size, waited),
            lambda both: record(
                sale_days=F.size(sale_days).cast("bigint"),
                smoothed_size=both[0],
                smoothed_wait=both[1],
                daily_rate=both[0] / both[1],
            ),
        )

    positions = F.transform(sales, lambda value, day: F.when(value > 0, day))
    return arrays.let(F.array_compact(positions), estimate)


def compute_croston_rates(
    histories: Histories, alpha: float = CROSTON_ALPHA
) -> DataFrame:
    """Per series, its smoothed sale size and wait, and the daily rate that they imply."""
    estimate = smooth_croston(F.col(SALES), F.lit(alpha))
    return histories.frame.select(*SERIES_KEY, F.inline(F.array(estimate)))


def fit_smoothed_levels(
    histories: Histories, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Per series with two values or more, the smallest weight with the least error, and its level."""
    search = _make_alpha_search(sorted(alphas), len(histories.days))
    fits = histories.frame.select(*SERIES_KEY, SALES).mapInArrow(
        partial(map, search), BEST_FITS_SCHEMA
    )
    return fits.filter(F.col("observed") >= 2)


def _make_alpha_search(
    alphas: Sequence[float], days: int
) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
    """The search for a batch of series, as a closure so that executors don't need this package.

    Each day is one vector step for all series and weights of the batch. The same recurrence as a
    built-in ``aggregate`` is interpreted value by value, and takes many times as long.
    """
    weights = np.array(alphas)
    names = BEST_FITS_SCHEMA.names

    def search(series: pa.RecordBatch) -> pa.RecordBatch:
        sales = (
            series[SALES]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(series), days)
        )
        observed = np.zeros(len(series), np.int64)
        level, squared_error = np.zeros((2, len(weights), len(series)))
        for values in sales.T:
            present = ~np.isnan(values)
            level = np.where(observed == 0, values, level)
            error = np.where(present, values - level, 0)
            level += weights[:, np.newaxis] * error
            squared_error += error * error
            observed += present
        chosen = np.argmax(
            squared_error
            <= squared_error.min(axis=0) * (1 + TIE_TOLERANCE) + TIE_TOLERANCE,
            axis=0,
        )
        best = chosen, np.arange(len(series))
        rmse = np.sqrt(squared_error[best] / np.maximum(observed - 1, 1))
        keys = series.select(SERIES_KEY).columns
        return pa.record_batch(
            [*keys, observed, weights[chosen], level[best], rmse], names
        )

    return search
