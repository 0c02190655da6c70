"""Frequency tables (tallies): the sorted distinct values of a series, each with its count in ``days``.

Units sold have low cardinality, so a tally is much smaller than the history it summarizes. It yields the
same exact quartiles and can be updated incrementally by adding or removing days.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandprep.functions.arrays import let, run_length_encode
from demandprep.functions.numeric import iqr_fences


def of_positive(values: Column) -> Column:
    """Build a tally of the positive elements of an array."""
    runs = run_length_encode(
        F.sort_array(F.filter(values, lambda value: value > 0)), lambda a, b: a != b
    )
    return _drop_zero_counts(
        F.transform(runs, lambda run: _make_entry(run["value"], run["length"]))
    )


def update_tally(tally: Column, removed: Column, added: Column) -> Column:
    """Subtract the ``removed`` tally and add the ``added`` one. ``tally`` must contain all removed counts."""

    def sum_by_value(entries: Column) -> Column:
        def sum_run(run: Column) -> Column:
            run_entries = F.slice(entries, run["start"] + 1, run["length"])
            return _make_entry(
                run["value"],
                F.aggregate(
                    run_entries, F.lit(0), lambda acc, entry: acc + entry["days"]
                ),
            )

        runs = F.filter(
            run_length_encode(entries["value"], lambda a, b: a != b),
            lambda run: run["length"] > 0,
        )
        return _drop_zero_counts(F.transform(runs, sum_run))

    negated = F.transform(
        removed, lambda entry: _make_entry(entry["value"], -entry["days"])
    )
    return let(F.sort_array(F.concat(tally, negated, added)), sum_by_value)


def fences(tally: Column, multiplier: float) -> Column:
    """Compute quartiles and IQR fences from a tally, matching `arrays.fit_iqr_fences` on the raw values."""

    def compute_fences(entries: Column) -> Column:
        def value_at(rank: Column) -> Column:
            def advance(state: Column, entry: Column) -> Column:
                next_state = _make_entry(entry["value"], state["days"] - entry["days"])
                return F.when(state["days"] < 0, state).otherwise(next_state)

            return F.aggregate(
                entries,
                _make_entry(F.lit(None).cast("double"), rank.cast("int")),
                advance,
            )["value"]

        def interpolate(position: Column) -> Column:
            lower = value_at(F.floor(position))
            upper = value_at(F.ceil(position))
            return let(
                lower, lambda low: low + (upper - low) * (position - F.floor(position))
            )

        max_rank = F.aggregate(
            entries, F.lit(-1), lambda acc, entry: acc + entry["days"]
        )
        quartiles = F.transform(
            F.lit([0.25, 0.75]),
            lambda probability: let(max_rank * probability, interpolate),
        )
        return let(quartiles, lambda q: iqr_fences(q[0], q[1], multiplier))

    return let(tally, compute_fences)


def _make_entry(value: Column, days: Column) -> Column:
    return F.struct(value.alias("value"), days.alias("days"))


def _drop_zero_counts(entries: Column) -> Column:
    return F.filter(entries, lambda entry: entry["days"] > 0)
