"""Column expressions for time series stored as arrays with one value per day, oldest first."""

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandprep.functions.numeric import clip_round, iqr_fences


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Without this binding, an expression used inside a lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_literal(elements: list, element_type: str) -> Column:
    """Build a large array literal as a single expression that the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(elements)), f"array<{element_type}>")


def count_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``predicate``."""
    return F.size(F.filter(values, predicate)).cast("bigint")


def count_nulls(values: Column) -> Column:
    """Count the null elements."""
    return count_where(values, lambda value: value.isNull())


def sum_non_null(values: Column) -> Column:
    """Return the sum of the non-null elements, or 0 if there are none."""
    return F.aggregate(
        values, F.lit(0.0), lambda acc, value: F.coalesce(acc + value, acc)
    )


def mean_non_null(values: Column) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    return let(
        F.array_compact(values),
        lambda non_null: F.try_divide(sum_non_null(non_null), F.size(non_null)),
    )


def partial_trailing_mean(values: Column, position: Column, days: int) -> Column:
    """Return the `mean_non_null` of the ``days`` elements before ``position``, allowing a partial window."""
    window_size = F.least(position, F.lit(days))
    return mean_non_null(F.slice(values, position - window_size + 1, window_size))


def nulls(count: Column | int) -> Column:
    """Return an array of ``count`` nulls that is coerced to the type of any array it is concatenated with."""
    return F.array_repeat(F.lit(None), count)


def nan_to_null(values: Column) -> Column:
    """Replace NaN with null. NaN is the largest double, so a max check avoids copying arrays without it."""

    def replace_nans(arr: Column) -> Column:
        cleaned = F.transform(arr, lambda value: F.nanvl(value, F.lit(None)))
        return F.when(F.isnan(F.array_max(arr)), cleaned).otherwise(arr)

    return let(values, replace_nans)


def fill_forward(values: Column, limit: int) -> Column:
    """Forward-fill the first ``limit`` nulls of each gap with the last non-null value."""

    def fill(arr: Column) -> Column:
        return F.transform(
            arr,
            lambda value, index: F.coalesce(
                value, *(F.get(arr, index - lag) for lag in range(1, limit + 1))
            ),
        )

    return let(values, fill)


def run_length_encode(
    values: Column, is_run_start: Callable[[Column, Column], Column]
) -> Column:
    """Split an array into runs, starting a new run wherever ``is_run_start(previous, element)`` is true.

    Each run is a struct of its first ``value``, its ``start`` index and its ``length``.
    """

    def encode(arr: Column) -> Column:
        run_starts = F.filter(
            F.sequence(F.lit(0), F.size(arr) - 1),
            lambda index: is_run_start(F.get(arr, index - 1), F.get(arr, index))
            | (index == 0),
        )
        return let(
            run_starts,
            lambda starts: F.transform(starts, partial(build_run, arr, starts)),
        )

    def build_run(arr: Column, starts: Column, start: Column, index: Column) -> Column:
        end = F.coalesce(F.get(starts, index + 1), F.size(arr))
        first_value = F.get(arr, start)
        return F.struct(
            first_value.alias("value"),
            start.alias("start"),
            (end - start).alias("length"),
        )

    return let(values, encode)


def carry_forward(values: Column) -> Column:
    """Forward-fill nulls with the last non-null value, without a limit. Leading nulls remain null."""
    runs = run_length_encode(values, lambda _, value: value.isNotNull())
    return F.flatten(
        F.transform(runs, lambda run: F.array_repeat(run["value"], run["length"]))
    )


def prefix_counts(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the number of elements that satisfy ``predicate`` before each index, followed by the total."""
    runs = run_length_encode(
        F.concat(nulls(1), values), lambda _, value: predicate(value)
    )
    return F.flatten(
        F.transform(
            runs, lambda run, run_index: F.array_repeat(run_index, run["length"])
        )
    )


def quantile_of_sorted(sorted_values: Column, probability: float) -> Column:
    """Return the exact, linearly interpolated quantile of a sorted array, or null if it is empty."""
    position = (F.size(sorted_values) - 1) * probability
    lower = F.get(sorted_values, F.floor(position).cast("int"))
    upper = F.get(sorted_values, F.ceil(position).cast("int"))
    return lower + (upper - lower) * (position - F.floor(position))


def fit_iqr_fences(values: Column, multiplier: float) -> Column:
    """Compute the quartiles and IQR fences of the positive elements. All fields are null if there are none."""
    return let(
        F.sort_array(F.filter(values, lambda value: value > 0)),
        lambda positives: iqr_fences(
            quantile_of_sorted(positives, 0.25),
            quantile_of_sorted(positives, 0.75),
            multiplier,
        ),
    )


def clip_outliers(values: Column, fences: Column, keep_zeros: bool) -> Column:
    """Clip each element to the fences and round it. If the fences are null, return the array unchanged."""
    return let(
        fences,
        lambda bounds: F.when(bounds["upper_fence"].isNull(), values).otherwise(
            F.transform(values, lambda value: clip_round(value, bounds, keep_zeros))
        ),
    )


def lag_element(values_col: str, position_col: str, days: int) -> Column:
    """Return the element of ``values_col`` that is ``days`` before ``position_col``, or null if out of bounds."""
    return F.expr(_lag_sql(values_col, position_col, days))


def trailing_mean(values_col: str, position_col: str, days: int) -> Column:
    """Return the mean of the ``days`` elements before ``position_col``, or null if any is missing.

    The lookups are unrolled so that codegen compiles them into the loop that explodes the array.
    A lambda would be interpreted and would need a copy of the array on every row.
    """
    sum_sql = " + ".join(
        _lag_sql(values_col, position_col, lag) for lag in range(1, days + 1)
    )
    return F.expr(f"({sum_sql}) / {days}")


def densify_by_day(entries: Column, length: int) -> Column:
    """Build a dense array of ``length`` days in one pass, placing each struct at index ``day_no``.

    ``entries`` must be sorted by ``day_no`` with no duplicate days, or null if there are no entries.
    Days without an entry are null. If all days are consecutive, the entries are copied as one block.
    """

    def densify(sparse: Column) -> Column:
        def day_at(index: Column | int) -> Column:
            return F.coalesce(F.get(sparse, index)["day_no"], F.lit(length))

        def pad_to_next_entry(entry: Column, index: Column) -> Column:
            return F.concat(
                F.array(entry), nulls(day_at(index + 1) - entry["day_no"] - 1)
            )

        end_day = day_at(F.size(sparse) - 1) + 1
        right_padded = F.when(
            end_day - day_at(0) == F.size(sparse),
            F.concat(sparse, nulls(length - end_day)),
        ).otherwise(F.flatten(F.transform(sparse, pad_to_next_entry)))
        return F.concat(nulls(day_at(0)), F.coalesce(right_padded, F.array()))

    return let(entries, densify)


def _lag_sql(values_col: str, position_col: str, days: int) -> str:
    """Build the SQL lookup at ``position_col - days``, using ``datediff`` to compile without an overflow check."""
    index_sql = (
        f"datediff(date_from_unix_date({position_col}), date_from_unix_date({days}))"
    )
    return f"double(get({values_col}, {index_sql}))"
