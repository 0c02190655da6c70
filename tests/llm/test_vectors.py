"""Test quantized vector arithmetic against Python's arbitrary-precision integers."""

import math

import numpy as np
from hypothesis import example, given
from hypothesis import strategies as st

from demandprep.llm.vectors import MAX_QUANTIZED_VALUE, ExactMean, quantize_vectors
from demandprep.session import saved
from tests.support import make_df

INT64_SQRT_LIMIT = math.isqrt(2**63)
LEVELS = st.one_of(
    *(
        st.integers(-bound, bound)
        for bound in (9, INT64_SQRT_LIMIT, MAX_QUANTIZED_VALUE)
    )
)


def compute_expected_deviation(row, count, sums):
    deviation = sum(
        (count * value - total) ** 2 for value, total in zip(row, sums, strict=True)
    )
    return deviation if deviation < 2**63 else None


@given(st.lists(st.tuples(LEVELS, LEVELS), min_size=1, max_size=5))
@example([(0, 0), (INT64_SQRT_LIMIT, 0)])
@example([(0, 0), (INT64_SQRT_LIMIT + 1, 0)])
@example([(0, 0), (2**32, 0)])
@example([(MAX_QUANTIZED_VALUE, 1)] * 4 + [(MAX_QUANTIZED_VALUE - 1, 0)])
def test_deviation_is_exact_or_null_on_overflow(rows):
    sums = tuple(map(sum, zip(*rows, strict=True)))
    actual = ExactMean(len(rows), sums).deviations(np.array(rows))
    assert actual.to_pylist() == [
        compute_expected_deviation(row, len(rows), sums) for row in rows
    ]


def test_clamps_extreme_values_and_sums_without_overflow(spark):
    rows = [(n, [1e300, -1e30, n / 3 - 1], "mine") for n in range(9)]
    df = make_df(
        spark, "vec_id long, vector array<double>, deviation string", rows
    ).coalesce(2)
    expected = [
        [
            MAX_QUANTIZED_VALUE + 5,
            5 - MAX_QUANTIZED_VALUE,
            math.floor(64 * row[1][2]) + 5,
        ]
        for row in rows
    ]
    sums = tuple(map(sum, zip(*expected, strict=True)))

    quantized_df = saved(quantize_vectors(df, per_unit=64, zero=5))
    mean = ExactMean.of(quantized_df)
    assert mean == ExactMean(9, sums)
    actual = sorted(map(tuple, mean.with_deviation(quantized_df).collect()))
    assert actual == [
        (n, row, compute_expected_deviation(row, 9, sums))
        for n, row in enumerate(expected)
    ]
