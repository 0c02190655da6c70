"""Column expression helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandprep.functions.arrays import let


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of an array of non-negative integers in O(n log n).

    Appending to an array copies it, so a plain fold would be quadratic. Instead, successive passes
    combine each element with the one 1, 2, 4, ... positions before it.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan_levels(array: Column) -> Column:
        return F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)

    return let(values, lambda array: F.aggregate(scan_levels(array), array, scan_step))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without losing precision on large values."""
    return F.call_function("div", dividend, F.lit(divisor))
