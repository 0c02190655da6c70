"""Series histories: one row per series, with its daily values stored in arrays.

The number of series is unbounded, but the length of each is bounded by the calendar. In this layout,
filling, capping and lookbacks need neither a shuffle nor a sort, a join moves one row per series
instead of one per day, and no store or category can become a hot key. The arrays are exploded to daily
rows last, in the task that writes or aggregates them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.functions import arrays
from demandprep.operators.days import DayAxis, Period
from demandprep.operators.joins import join_calendar, join_series
from demandprep.operators.matrix import SalesMatrix
from demandprep.schemas import SERIES_KEY
from demandprep.session import checkpointed, get_task_count_for_rows

BY_DAY_SUFFIX = "_by_day"
SALES = "sales" + BY_DAY_SUFFIX
PRICES = "sell_price" + BY_DAY_SUFFIX
# Under a minute of work, and enough daily rows for a file of tens of megabytes.
CELLS_PER_TASK = 8_000_000


@dataclass(frozen=True)
class Histories:
    """A ``frame`` with one row per series, whose ``<name>_by_day`` array columns are aligned with ``days``.

    Joins repartition the series into ``tasks`` partitions. Spark sizes partitions by compressed bytes, which
    would leave cores idle on a small input and give each task tens of millions of days on a large one.
    """

    frame: DataFrame
    days: DayAxis
    tasks: int | None = None

    @classmethod
    def of(cls, matrix: SalesMatrix, days: DayAxis) -> Histories:
        """Build histories by packing the matrix's columns for ``days`` into an array, in date order."""
        num_tasks = get_task_count_for_rows(
            matrix.frame.sparkSession, matrix.cell_count(), CELLS_PER_TASK
        )
        return cls(matrix.pack(days.labels, SALES), days, num_tasks)

    @property
    def day_arrays(self) -> list[str]:
        return [name for name in self.frame.columns if name.endswith(BY_DAY_SUFFIX)]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Histories:
        """Apply a transformation, which must preserve one row per series and the arrays' day alignment."""
        return replace(self, frame=func(self.frame))

    def with_columns(self, columns: Mapping[str, Column]) -> Histories:
        """Add or replace columns."""
        return self.transform(lambda df: df.withColumns(dict(columns)))

    def spread(self) -> Histories:
        """Repartition the series into ``tasks`` partitions, ahead of work that costs much more than the scan."""
        return (
            self.transform(lambda df: df.repartition(self.tasks, *SERIES_KEY))
            if self.tasks
            else self
        )

    def join(self, series_df: DataFrame, how: str = "left") -> Histories:
        """Join a table that has at most one row per series."""
        sides = [self.frame, series_df]
        if self.tasks:
            sides = [side.repartition(self.tasks, *SERIES_KEY) for side in sides]
        return replace(self, frame=join_series(*sides, how))

    def checkpointed(self) -> Histories:
        """Checkpoint the histories, so that a job reading them several times computes them only once."""
        return self.transform(checkpointed)

    def over(self, days: DayAxis) -> Histories:
        """Reindex to another day axis, dropping days outside it and filling new days with null."""
        overlap = days.between(
            max(days.first, self.days.first), min(days.last, self.days.last)
        )
        left_padding = min(len(days), days.position(overlap.first))
        right_padding = len(days) - left_padding - len(overlap)

        def reindex(name: str) -> Column:
            if (
                overlap.skipped
                != self.days.between(overlap.first, overlap.last).skipped
            ):
                index_by_day = {day: day_no for day_no, day in enumerate(self.days)}
                source_indices = arrays.array_literal(
                    [index_by_day.get(day) for day in days], "int"
                )
                return F.transform(source_indices, lambda day_no: F.get(name, day_no))
            overlap_values = F.slice(
                name, self.days.position(overlap.first) + 1, len(overlap)
            )
            return F.concat(
                arrays.nulls(left_padding), overlap_values, arrays.nulls(right_padding)
            )

        return replace(
            self.with_columns({name: reindex(name) for name in self.day_arrays}),
            days=days,
        )

    def before(self, cutoff: date) -> Histories:
        """Keep only the days before ``cutoff``."""
        return self.over(self.days.before(cutoff))

    def sales_before(self, cutoff: date | None) -> Column:
        """Return the sales array up to but excluding ``cutoff``, or the full array if there is no cutoff."""
        return (
            F.slice(SALES, 1, len(self.days.before(cutoff))) if cutoff else F.col(SALES)
        )

    def with_rows(
        self, name: str, daily_df: DataFrame, columns: Sequence[str]
    ) -> Histories:
        """Add daily rows as a ``<name>_by_day`` array of structs, with null for days that have no row.

        ``daily_df`` must be unique per series and ``date``, so each series collects at most one row per day.
        """
        entry = F.struct(self.days.day_no(F.col("date")).alias("day_no"), *columns)
        collected_df = (
            daily_df.filter(self.days.holds(F.col("date")))
            .groupBy(*SERIES_KEY)
            .agg(F.sort_array(F.collect_list(entry)).alias(name + BY_DAY_SUFFIX))
        )
        dense_array = arrays.densify_by_day(F.col(name + BY_DAY_SUFFIX), len(self.days))
        return self.join(collected_df).with_columns({name + BY_DAY_SUFFIX: dense_array})

    def daily(
        self, *calendar_columns: str, since: date | Column | None = None
    ) -> DataFrame:
        """Explode to one row per series and day, with ``day_no``, ``date`` and a ``<name>`` column per array.

        ``since`` is either a start date or a column holding each series' starting ``day_no``.
        The arrays are retained for lookbacks, so select only the columns you need before any operation
        that copies rows, such as a shuffle or a write.
        """
        offset, sales_array = 0, F.col(SALES)
        if since is not None:
            offset = (
                since if isinstance(since, Column) else len(self.days.before(since))
            )
            sales_array = F.slice(SALES, offset + 1, len(self.days))
        # posexplode_outer keeps the optimizer from re-evaluating the array for an emptiness check.
        daily_df = self.frame.filter(F.lit(offset < len(self.days))).select(
            "*", F.posexplode_outer(sales_array).alias("day_no", "sales")
        )
        day_no = F.col("day_no") + offset
        other_columns = {
            n.removesuffix(BY_DAY_SUFFIX): F.get(n, day_no)
            for n in self.day_arrays
            if n != SALES
        }
        daily_df = daily_df.withColumns(
            {"day_no": day_no, "date": self.days.date_at(day_no), **other_columns}
        )
        if calendar_columns:
            daily_df = join_calendar(
                daily_df, self.days, *calendar_columns, on="day_no"
            )
        return daily_df

    def by_period(self, periods: Sequence[Period]) -> DataFrame:
        """Explode to one row per series and period, with the `Period` fields. Retains the arrays, like `daily`."""
        period_rows = [period._asdict() for period in periods]
        period_array = arrays.array_literal(
            period_rows, "struct<key: bigint, day_no: int, days: int>"
        )
        return self.frame.select("*", F.inline(period_array))

    def weekly(self) -> DataFrame:
        """Aggregate priced histories by ``wm_yr_wk`` into ``observed`` days, ``units`` and ``sell_price``."""
        weeks = self.days.weeks()
        max_week_days = max(week.days for week in weeks)
        sales_exprs = [
            f"IF({day} < days, {SALES}[day_no + {day}], NULL)"
            for day in range(max_week_days)
        ]
        return self.by_period(weeks).withColumns(
            {
                "wm_yr_wk": F.col("key"),
                "observed": F.expr(
                    " + ".join(f"int({value} IS NOT NULL)" for value in sales_exprs)
                ),
                "units": F.expr(
                    " + ".join(f"coalesce({value}, 0D)" for value in sales_exprs)
                ),
                "sell_price": F.get(PRICES, "day_no"),
            }
        )
