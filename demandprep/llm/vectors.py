"""Matrix conversion and integer quantization for a ``vector`` column of finite, fixed-length arrays.

Spark interprets higher-order function lambdas once per array element, so this arithmetic runs on Arrow
batches instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandprep.llm.tasks import Batches, Columns, map_batches, ship_package

# Maximum distance from the zero point, so that the difference of any two quantized values fits in 64 bits.
MAX_QUANTIZED_VALUE = 1 << 61
HALF_BITS = 32


def vectors_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a batch of vectors to a matrix with one row per vector."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of `vectors_to_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def quantize_vectors(df: DataFrame, per_unit: int, zero: int = 0) -> DataFrame:
    """Quantize each vector element ``c`` to ``floor(per_unit * c) + zero``, keeping all rows.

    The magnitude of the first term is clipped to `MAX_QUANTIZED_VALUE`.
    """
    ship_package(df.sparkSession)
    limit = MAX_QUANTIZED_VALUE / per_unit

    @F.arrow_udf("array<long>")
    def quantize_udf(vectors: pa.Array) -> pa.Array:
        return matrix_to_vectors(
            np.floor(per_unit * vectors_to_matrix(vectors).clip(-limit, limit)).astype(
                np.int64
            )
            + zero
        )

    return df.withColumn("vector", quantize_udf("vector"))


@dataclass(frozen=True)
class ExactMean:
    """The mean of ``count`` vectors from `quantize_vectors`, stored as exact per-dimension ``sums``."""

    count: int
    sums: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame) -> ExactMean:
        """Compute the mean of all rows of a materialized DataFrame, including duplicates.

        Only per-task partial sums are shuffled.
        """
        partial_sums_df = map_batches(
            df.select("vector"), _sum_batches, "dimension int, total decimal(38, 0)"
        )
        sums = sorted(partial_sums_df.groupBy("dimension").sum("total").collect())
        return cls(df.count(), tuple(int(total) for _, total in sums))

    def deviations(self, matrix: np.ndarray) -> pa.Array:
        """Return each row's exact squared distance from the mean times ``count ** 2``; null on int64 overflow."""
        quotients, remainders = (
            np.array([divmod(total, self.count) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )
        centered = matrix - quotients
        # Integer overflow wraps around. If the float estimate is below 2 ** 64, the sign reveals any overflow.
        int_result = np.square(self.count * centered - remainders).sum(axis=1)
        float_estimate = np.square(float(self.count) * centered - remainders).sum(
            axis=1
        )
        return pa.array(
            int_result, mask=(float_estimate > 1.5 * 2**63) | (int_result < 0)
        )

    def with_deviation(self, df: DataFrame) -> DataFrame:
        """Add or replace the ``deviation`` column, keeping all rows and other columns."""
        ship_package(df.sparkSession)

        @F.arrow_udf("long")
        def deviation_udf(vectors: pa.Array) -> pa.Array:
            return self.deviations(vectors_to_matrix(vectors))

        return df.withColumn("deviation", deviation_udf("vector"))


def _sum_batches(batches: Batches) -> Iterator[Columns]:
    """Sum each dimension, adding the high and low 32 bits separately so that no batch can overflow."""
    totals = 0
    for batch in filter(len, batches):
        matrix = vectors_to_matrix(batch["vector"])
        high = (matrix >> HALF_BITS).sum(axis=0)
        low = (matrix & (1 << HALF_BITS) - 1).sum(axis=0)
        totals = totals + (high.astype(object) << HALF_BITS) + low.astype(object)
    if np.ndim(totals):
        yield {"dimension": np.arange(len(totals)), "total": totals.tolist()}
