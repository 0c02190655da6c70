"""Closed-form ordinary least squares from a single aggregation.

The column cross-product sums are sufficient statistics for a linear fit. They form a small matrix
regardless of row count and are additive, so nested training sets can share a single pass.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"
# A feature whose variance is below this fraction of its mean square is constant up to rounding error.
ZERO_VARIANCE_TOLERANCE = 1e-9
# Relative singular value cutoff below which standardised features are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearModel:
    """Fitted weights for each feature and `INTERCEPT`, with the training row count and RMSE."""

    weights: Mapping[str, float]
    train_rows: int
    train_rmse: float | None


@dataclass(frozen=True)
class Moments:
    """The cross-product matrix of a constant, the features and the target, in that order."""

    features: Sequence[str]
    products: np.ndarray

    @classmethod
    def empty(cls, features: Sequence[str]) -> Moments:
        """Return all-zero moments, representing an empty dataset."""
        return cls(features, np.zeros((len(features) + 2,) * 2))

    @property
    def target_mean(self) -> float | None:
        n_rows = self.products[0, 0]
        target_sum = self.products[0, -1]
        return float(target_sum / n_rows) if n_rows else None

    def __add__(self, other: Moments) -> Moments:
        return Moments(self.features, self.products + other.products)

    def fit(self) -> LinearModel:
        """Fit an unregularised model. Constant features get weight 0, and collinear features share their weight."""
        n_rows = int(self.products[0, 0])
        if n_rows == 0:
            return LinearModel({}, 0, None)
        means = self.products[0, 1:] / n_rows
        centred = self.products[1:, 1:] - n_rows * np.outer(means, means)
        active = np.flatnonzero(
            centred.diagonal()[:-1]
            > ZERO_VARIANCE_TOLERANCE * self.products.diagonal()[1:-1]
        )
        scale = np.sqrt(centred.diagonal()[active])
        correlation = centred[np.ix_(active, active)] / np.outer(scale, scale)
        slopes = np.zeros(len(self.features))
        slopes[active] = (
            np.linalg.lstsq(
                correlation, centred[active, -1] / scale, COLLINEARITY_TOLERANCE
            )[0]
            / scale
        )
        intercept = means[-1] - slopes @ means[:-1]
        squared_error = max(0.0, centred[-1, -1] - slopes @ centred[:-1, -1])
        weights = {
            INTERCEPT: float(intercept),
            **dict(zip(self.features, slopes.tolist(), strict=True)),
        }
        return LinearModel(weights, n_rows, math.sqrt(squared_error / n_rows))


def compute_moments_by_group(
    df: DataFrame, features: Sequence[str], target: str, group_col: Column | str
) -> dict[object, Moments]:
    """Compute the moments of each group and collect them to the driver. Expects few groups and no nulls."""
    terms = ["1D", *(f"double({name})" for name in (*features, target))]
    sums_sql = ", ".join(
        f"sum({a} * {b})" for a, b in combinations_with_replacement(terms, 2)
    )

    def to_symmetric_matrix(upper: Sequence[float]) -> np.ndarray:
        matrix = np.zeros((len(terms),) * 2)
        matrix[np.triu_indices(len(terms))] = upper
        return matrix + np.triu(matrix, 1).T

    group_rows = df.groupBy(group_col).agg(F.expr(f"array({sums_sql})")).collect()
    return {
        group: Moments(features, to_symmetric_matrix(upper))
        for group, upper in group_rows
    }


def predict(weights: Mapping[str, float | Column]) -> Column:
    """Build the prediction column of a linear model. It is null if the model had no training rows."""
    terms = (
        F.col(name) * weight for name, weight in weights.items() if name != INTERCEPT
    )
    return sum(terms, F.lit(weights.get(INTERCEPT)).cast("double"))
