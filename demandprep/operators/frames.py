"""Sums over time-based ``RANGE BETWEEN`` window frames, for groups too large for a window function.

Spark sends a whole window partition to one task and recomputes a sliding frame for every row. Here each value
is added when it enters the frame and subtracted when it leaves, so one running total serves all rows,
regardless of frame width. The total returns to zero after each group, so it can continue across groups, and
each range partition (``stretch``) needs only the total of the preceding partitions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from demandprep.errors import SchemaError
from demandprep.operators.ordered import AFTER, ASKING, BEFORE, GROUP, in_stretches
from demandprep.operators.tables import named, record, to_ticks
from demandprep.session import get_task_count_for_rows

ORDER = [*GROUP, "time", "turn"]


@dataclass(frozen=True)
class RangeSum:
    """A sum of ``value`` from ``start`` to ``end`` ticks after the current row, inclusive (see `to_ticks`)."""

    value: Column
    start: int
    end: int = 0

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError("a frame must not end before it starts")


def with_range_sums(
    df: DataFrame, by: Sequence[str], time_col: str, sums: Mapping[str, RangeSum]
) -> DataFrame:
    """Add the named ``sums`` over each row's group, replacing any existing columns with those names.

    Values must be integers or decimals, because only those can be subtracted without rounding error. Null
    values are ignored, and an empty frame sums to 0. Null keys form a group like any other. A row with a null
    time belongs to no frame and gets null sums. Rows with the same group and time get the same sums.

    All sums share one sort, and rows with the same group and time are pre-aggregated before it. The input is
    scanned several times, so it should be materialized.
    """
    specs = {f"value_{index}": spec for index, spec in enumerate(sums.values())}
    time_ticks = to_ticks(df, time_col) + F.lit(0).cast("long")
    sort_keys = named(
        {
            "group_hash": F.xxhash64(F.lit(0), *by),
            "group": F.struct(F.lit(0), *by),
            "time": time_ticks,
        }
    )
    values_df = df.select(
        *sort_keys, *(spec.value.alias(name) for name, spec in specs.items())
    )
    if not all(
        isinstance(values_df.schema[name].dataType, IntegralType | DecimalType)
        for name in specs
    ):
        raise SchemaError(
            "range sums need whole numbers or decimals; cast fractions first"
        )

    queries = df.select(
        *sort_keys, F.lit(ASKING).alias("turn"), F.struct("*").alias("row")
    )
    events_per_row = 1 + 2 * len({(spec.start, spec.end) for spec in sums.values()})
    num_partitions = get_task_count_for_rows(
        df.sparkSession, df.count() * events_per_row
    )
    combined_df = queries.unionByName(
        _build_delta_events(values_df, specs), allowMissingColumns=True
    )
    events = in_stretches(combined_df, ORDER, num_partitions)
    row = F.col("row")
    for name, value_col in zip(sums, specs, strict=True):
        row = row.withField(
            name, F.when(F.isnotnull("time"), F.coalesce(value_col, F.lit(0)))
        )
    result_df = _compute_running_totals(events, list(specs), num_partitions).filter(
        F.col("turn") == ASKING
    )
    return result_df.select(row.alias("row")).select("row.*")


def _build_delta_events(
    values_df: DataFrame, specs: Mapping[str, RangeSum]
) -> DataFrame:
    """Build events that add each value just before the first time it applies to and subtract it after the last."""
    totals_by_time = (
        values_df.dropna(subset="time")
        .groupBy(*GROUP, "time")
        .agg(*_sum_columns(list(specs)))
    )
    deltas = []
    for start, end in sorted({(spec.start, spec.end) for spec in specs.values()}):
        uses_frame = {
            name: (spec.start, spec.end) == (start, end) for name, spec in specs.items()
        }
        additions = {
            name: F.when(F.lit(is_match), F.col(name))
            for name, is_match in uses_frame.items()
        }
        subtractions = {name: -amount for name, amount in additions.items()}
        deltas.append(record(time=F.col("time") - end, turn=BEFORE, **additions))
        deltas.append(record(time=F.col("time") - start, turn=AFTER, **subtractions))
    return totals_by_time.select(*GROUP, F.inline(F.array(*deltas)))


def _compute_running_totals(
    events: DataFrame, value_cols: list[str], num_partitions: int
) -> DataFrame:
    """Compute global running totals, seeding each range partition with the totals of the preceding ones.

    The seed row has a null group, so it sorts first.
    """
    preceding_window = Window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy("stretch")
        .orderBy(*ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_totals = events.groupBy("stretch").agg(*_sum_columns(value_cols))
    offsets = partition_totals.withColumns(
        {name: F.sum(name).over(preceding_window) for name in value_cols}
    )
    combined_df = events.unionByName(offsets, allowMissingColumns=True).repartitionById(
        num_partitions, "stretch"
    )
    return combined_df.withColumns(
        {name: F.sum(name).over(running_window) for name in value_cols}
    )


def _sum_columns(value_cols: list[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in value_cols]
