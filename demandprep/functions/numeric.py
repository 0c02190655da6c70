"""Scalar and aggregate numeric expressions that follow this library's null-handling rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandprep.settings import (
    INTERMITTENT,
    INTERMITTENT_ZERO_RATIO,
    MIN_MEAN_FOR_CV,
    REGULAR,
)

# A difference of two sums is considered numerically stable if it exceeds this fraction of their magnitude.
CONDITIONING_THRESHOLD = 1e-6


def iqr_fences(q1: Column, q3: Column, multiplier: float) -> Column:
    """Return a struct of both quartiles and the IQR outlier fences, with the lower fence clamped at zero."""
    margin = (q3 - q1) * multiplier
    lower = F.when(q1 < margin, 0.0).otherwise(q1 - margin)
    return F.struct(
        q1.alias("q1"),
        q3.alias("q3"),
        lower.alias("lower_fence"),
        (q3 + margin).alias("upper_fence"),
    )


def clip_round(value: Column, fences: Column, keep_zeros: bool = False) -> Column:
    """Clip to the fences, then round half to even. Nulls are preserved."""
    lower = fences["lower_fence"]
    upper = fences["upper_fence"]
    is_low_outlier = (value < lower) & (value != 0) if keep_zeros else value < lower
    return F.rint(
        F.when(is_low_outlier, lower).when(value > upper, upper).otherwise(value)
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return F.try_divide(numerator * 100.0, denominator)


def pct_lift(treated: Column, baseline: Column) -> Column:
    """Return the percentage lift of ``treated`` over ``baseline``, or null if the baseline is zero."""
    return F.try_divide(treated - baseline, baseline) * 100


def exactly_one_null(left: Column, right: Column) -> Column:
    """Return whether exactly one of the two values is null."""
    return left.isNull() != right.isNull()


def coefficient_of_variation(
    std: Column, mean: Column, min_mean: float = MIN_MEAN_FOR_CV
) -> Column:
    """Return the coefficient of variation, or null if the mean is below ``min_mean``."""
    return F.when(mean >= min_mean, F.try_divide(std, mean))


def demand_type(
    zero_ratio: Column, threshold: float = INTERMITTENT_ZERO_RATIO
) -> Column:
    """Classify a series as regular or intermittent by its fraction of zero-sales days."""
    return F.when(zero_ratio < threshold, REGULAR).otherwise(INTERMITTENT)


def total(value: Column | str) -> Column:
    """Aggregate function: return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sample_std(value: Column) -> Column:
    """Aggregate function: return the sample standard deviation, bitwise identical for any row order.

    Sums of whole units are exact, so series with the same values get the same result and are assigned
    to the same stratum. Falls back to Spark's online algorithm, which depends on row order, only when
    the variance is so small relative to the mean that the sums would suffer catastrophic cancellation.
    """
    count = F.count(value).cast("double")
    value_sum = F.sum(value)
    scaled_sum_sq = count * F.sum(value * value)
    variance_numerator = scaled_sum_sq - value_sum * value_sum
    return (
        F.when(count < 2, None)
        .when(F.min(value) == F.max(value), 0.0)
        .when(
            variance_numerator > scaled_sum_sq * CONDITIONING_THRESHOLD,
            F.sqrt(variance_numerator / (count * (count - 1))),
        )
        .otherwise(F.stddev_samp(value))
    )


def rmse(error: Column) -> Column:
    """Aggregate function: return the root mean squared error."""
    return F.sqrt(F.avg(error * error))


def mae(error: Column) -> Column:
    """Aggregate function: return the mean absolute error."""
    return F.avg(F.abs(error))
