"""PCA whitening of embeddings using shifted CholeskyQR (Fukaya et al., SIAM J. Sci. Comput. 42, 2020).

Forming the covariance matrix squares the condition number and loses low-variance directions, so the centred
matrix ``A`` is factored as ``Q R`` instead. Each pass solves the rows against all previous triangular factors,
accumulates their Gram matrix and computes its Cholesky factor, until the result is orthonormal. ``R`` is the
product of the factors, and its right singular vectors are the principal components. ``Q`` is never
materialised, no vectors are shuffled, and the driver holds only d x d matrices for vectors of dimension d.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandprep.errors import InputError
from demandprep.llm.tasks import Batches, Columns, map_batches, ship_package
from demandprep.llm.vectors import vectors_to_matrix, matrix_to_vectors
from demandprep.sources.storage import Location

UNIT_ROUNDOFF = np.finfo(float).eps / 2
# Once the Gram matrix is this close to the identity, its Cholesky factor orthonormalises to machine precision.
ORTHONORMALITY_TOLERANCE = 0.1
# Each shifted pass resolves over four more digits of the singular values, out of sixteen in double precision.
MAX_PASSES = 6
VALUES_PER_BATCH = 1 << 20


def prepare_vectors(
    embeddings_df: DataFrame, dimension: int | None = None
) -> DataFrame:
    """Return ``vec_id`` and ``vector``: each ``embedding`` cast to doubles and zero-padded to the maximum length.

    To match a model fitted on other data, pass its ``dimension``; a longer embedding raises `InputError`.
    Rows are dropped if the embedding is null or contains a null or non-finite value. Duplicate rows and null
    ids are kept, other columns are ignored, and empty input returns no rows.
    """
    values = F.col("embedding").cast("array<double>")
    # NaN sorts above all values, and array_contains returns null if there is no match and the array has a null.
    valid_df = embeddings_df.filter(~F.array_contains(values, -math.inf))
    valid_df = valid_df.filter(F.coalesce(F.array_max(values), F.lit(0.0)) < math.inf)
    max_length = valid_df.agg(F.max(F.size(values))).first()[0] or 0
    if dimension is not None and max_length > dimension:
        raise InputError(
            f"an embedding has {max_length} entries, but the dimension is {dimension}"
        )
    padding = F.array_repeat(F.lit(0.0), (dimension or max_length) - F.size(values))
    return valid_df.select("vec_id", F.concat(values, padding).alias("vector"))


@dataclass(frozen=True)
class ShiftedMean:
    """A mean stored as a reference vector plus a residual, to avoid losing precision to a large offset."""

    origin: np.ndarray
    remainder: np.ndarray

    def subtracted_from(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.origin) - self.remainder


@dataclass(frozen=True)
class WhiteningModel:
    """The mean of ``count`` vectors and their principal ``components`` (rows), by descending ``variances``."""

    count: int
    centre: ShiftedMean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, vectors_df: DataFrame, n_components: int | None = None
    ) -> WhiteningModel:
        """Fit the model on a materialised DataFrame whose ``vector`` column is finite and of fixed length.

        Elements may be doubles or longs. Uses the population variance (divisor n) and does not deduplicate
        rows. Zero-variance directions cannot be whitened, so the number of components is capped at the rank
        of the centred data, which is zero with fewer than two distinct vectors. Components with tied variances
        form an arbitrary orthonormal basis of their subspace. Signs are chosen so that the largest-magnitude
        entry of each component is positive.
        """
        first_row = vectors_df.select("vector").first()
        origin = np.array(first_row.vector if first_row else [])
        count, dimension = vectors_df.count(), len(origin)
        totals = _sum_over_blocks(
            vectors_df, lambda rows: (rows - origin).sum(axis=0, dtype=float), dimension
        )
        centre = ShiftedMean(origin, totals / max(count, 1))

        _, singular_values, components = np.linalg.svd(
            _compute_r_factor(vectors_df, centre, count)
        )
        rank = np.count_nonzero(
            singular_values
            > 8 * dimension * UNIT_ROUNDOFF * singular_values.max(initial=0)
        )
        components = components[:rank][:n_components]
        variances = singular_values**2 / max(count, 1)
        for component in components:
            component *= np.sign(max(component, key=abs))
        return cls(
            count,
            centre,
            components,
            variances[: len(components)],
            float(variances.sum()),
        )

    @classmethod
    def load(cls, file: Location) -> WhiteningModel:
        """Load a model written by `save`. The round trip is lossless."""
        with np.load(io.BytesIO(file.read_bytes())) as archive:
            centre = ShiftedMean(archive["origin"], archive["remainder"])
            count = archive["count"].item()
            total_variance = archive["total_variance"].item()
            return cls(
                count,
                centre,
                archive["components"],
                archive["variances"],
                total_variance,
            )

    def save(self, file: Location) -> None:
        """Save the model as a NumPy archive, so new vectors can be projected into the same space."""
        buffer, fields = io.BytesIO(), vars(self) | vars(self.centre)
        np.savez(
            buffer,
            **{name: value for name, value in fields.items() if name != "centre"},
        )
        file.write_bytes(buffer.getvalue())

    @property
    def dimension(self) -> int:
        """The dimension of the input vectors."""
        return len(self.centre.origin)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """Centre the rows, project them onto the components, and scale each component to unit variance."""
        return (
            self.centre.subtracted_from(rows)
            @ self.components.T
            / np.sqrt(self.variances)
        )

    def apply(self, vectors_df: DataFrame) -> DataFrame:
        """Add a ``whitened`` vector column, replacing any existing column of that name."""
        ship_package(vectors_df.sparkSession)

        @F.arrow_udf("array<double>")
        def whiten_udf(column: pa.Array) -> pa.Array:
            return matrix_to_vectors(self.whiten(vectors_to_matrix(column)))

        return vectors_df.withColumn("whitened", whiten_udf("vector"))

    def identity_error(self, vectors_df: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
        size = len(self.components)
        moments = _compute_gram_matrix(
            vectors_df,
            lambda rows: np.insert(self.whiten(rows), 0, 1, axis=1),
            size + 1,
        )
        moments /= max(moments[0, 0], 1)
        covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
        return float(np.abs(covariance - np.eye(size)).max(initial=0))


def solve_upper_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """Solve ``X @ factor = rows`` for an upper triangular factor by recursive block substitution."""
    if len(factor) == 1:
        return rows / factor
    half = len(factor) // 2
    left = solve_upper_triangular(rows[:, :half], factor[:half, :half])
    return np.hstack(
        [
            left,
            solve_upper_triangular(
                rows[:, half:] - left @ factor[:half, half:], factor[half:, half:]
            ),
        ]
    )


def _compute_r_factor(
    vectors_df: DataFrame, centre: ShiftedMean, count: int
) -> np.ndarray:
    """Compute ``R`` for the centred rows. If rank-deficient, its null directions shrink to rounding error."""
    identity = np.eye(len(centre.origin))
    factors, r_factor = [], identity
    for _ in range(MAX_PASSES):
        gram = _compute_gram_matrix(
            vectors_df,
            partial(_orthogonalise_rows, centre, tuple(factors)),
            len(identity),
        )
        if not gram.any():
            return gram
        has_converged = (
            bool(factors)
            and np.linalg.norm(gram - identity, 2) < ORTHONORMALITY_TOLERANCE
        )
        # The shift exceeds the rounding error of the sums and the factorisation, preventing Cholesky breakdown.
        shift = (
            0
            if has_converged
            else 11 * (math.sqrt(count) + len(gram) + 1) * UNIT_ROUNDOFF * gram.trace()
        )
        factors.append(np.linalg.cholesky(gram + shift * identity, upper=True))
        r_factor = factors[-1] @ r_factor
        if has_converged:
            break
    return r_factor


def _orthogonalise_rows(
    centre: ShiftedMean, factors: tuple[np.ndarray, ...], rows: np.ndarray
) -> np.ndarray:
    rows = centre.subtracted_from(rows)
    for factor in factors:
        rows = solve_upper_triangular(rows, factor)
    return rows


def _compute_gram_matrix(
    vectors_df: DataFrame, transform: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Compute ``X.T @ X`` over all rows after applying ``transform``."""

    def compute_upper_triangle(rows: np.ndarray) -> np.ndarray:
        rows = transform(rows)
        return (rows.T @ rows)[np.triu_indices(size)]

    upper = np.zeros((size, size))
    upper[np.triu_indices(size)] = _sum_over_blocks(
        vectors_df, compute_upper_triangle, size * (size + 1) // 2
    )
    return upper + np.triu(upper, 1).T


def _sum_over_blocks(
    vectors_df: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the ``size`` outputs of ``block_fn`` over all row blocks, first per partition, then via a shuffle."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros(size)
        for batch in batches:
            rows = vectors_to_matrix(batch["vector"])
            for block in np.array_split(rows, 1 + rows.size // VALUES_PER_BATCH):
                totals += block_fn(block)
        yield {"slot": np.flatnonzero(totals), "total": totals[totals != 0]}

    partial_sums_df = map_batches(
        vectors_df.select("vector"), sum_partition, "slot int, total double"
    )
    indices, sums = partial_sums_df.groupBy("slot").sum("total").toArrow().columns
    totals = np.zeros(size)
    totals[indices.to_numpy()] = sums.to_numpy()
    return totals
