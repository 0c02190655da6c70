"""The retail calendar as the time axis of the sales matrix."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.errors import InputError
from demandprep.functions import arrays
from demandprep.functions.calendar import QUARTER_DAYS
from demandprep.functions.text import nullify_sentinel
from demandprep.schemas import EVENT_COLUMNS

# Config key that limits the size of calendar broadcasts and per-day arrays; defaults to about a century.
MAX_DAYS_SETTING = "spark.demandprep.maxCalendarDays"
DEFAULT_MAX_DAYS = 40_000


class Day(NamedTuple):
    """A single calendar day."""

    date: date
    label: str
    week: int


class Period(NamedTuple):
    """Consecutive days on an axis that share a key, such as their week."""

    key: int
    day_no: int
    days: int


def count_skipped_before(skipped: Sequence[date], cutoff: Column) -> Column:
    """Count the ``skipped`` dates before ``cutoff``. ``skipped`` must be sorted in ascending order."""
    if not skipped:
        return F.lit(0)
    span = (skipped[-1] - skipped[0]).days + 1
    counts = [
        bisect_left(skipped, skipped[0] + timedelta(offset))
        for offset in range(span + 1)
    ]
    index = F.least(
        F.greatest(F.datediff(cutoff, F.lit(skipped[0])), F.lit(0)), F.lit(span)
    )
    return F.get(arrays.array_literal(counts, "int"), index)


@dataclass(frozen=True)
class DayAxis:
    """Calendar days from ``first`` to ``last``, excluding ``skipped``, indexed by a zero-based ``day_no``.

    Lags and lookback windows count positions on the axis, so they ignore skipped days.
    """

    calendar: DataFrame
    known: Mapping[date, Day]
    first: date
    last: date
    skipped: tuple[date, ...] = ()

    @classmethod
    def of(cls, calendar_df: DataFrame) -> DayAxis:
        """Build an axis over the whole calendar, validating its size and rejecting duplicate or missing days."""
        max_days = int(
            calendar_df.sparkSession.conf.get(MAX_DAYS_SETTING, str(DEFAULT_MAX_DAYS))
        )
        rows = calendar_df.select("date", "d", "wm_yr_wk").limit(max_days + 1).collect()
        if not 0 < len(rows) <= max_days:
            raise InputError(
                f"the calendar must have from 1 to {max_days} rows; see {MAX_DAYS_SETTING}"
            )
        if any(value is None for row in rows for value in row):
            raise InputError("every calendar row needs a date, a day label and a week")
        days_by_date = {row.date: Day(*row) for row in rows}
        axis = cls(calendar_df, days_by_date, min(days_by_date), max(days_by_date))
        if (
            not len(rows)
            == len(days_by_date)
            == len({row.d for row in rows})
            == len(axis)
        ):
            raise InputError(
                "the calendar must list each date and day label once, without gaps"
            )
        return axis

    def __len__(self) -> int:
        return max(0, (self.last - self.first).days + 1) - len(self.skipped)

    def __iter__(self) -> Iterator[Day]:
        skipped = set(self.skipped)
        dates = (
            self.first + timedelta(offset) for offset in range(len(self) + len(skipped))
        )
        return (self.known[day] for day in dates if day not in skipped)

    @property
    def labels(self) -> list[str]:
        return [day.label for day in self]

    def between(self, first: date, last: date) -> DayAxis:
        """Return this axis trimmed or extended to run from ``first`` to ``last``, clamped to the calendar."""
        first, last = max(first, min(self.known)), min(last, max(self.known))
        skipped = tuple(day for day in self.skipped if first <= day <= last)
        return replace(self, first=first, last=last, skipped=skipped)

    def whole_calendar(self) -> DayAxis:
        """Return an axis over every day of the calendar."""
        return replace(self, skipped=()).between(date.min, date.max)

    def before(self, cutoff: date) -> DayAxis:
        """Return the part of this axis before ``cutoff``."""
        return self.between(self.first, min(self.last, cutoff - timedelta(1)))

    def following(self) -> DayAxis:
        """Return an axis over the calendar days after the end of this one."""
        return self.between(self.last + timedelta(1), date.max)

    def covering(self, labels: Sequence[str]) -> DayAxis:
        """Return an axis over the given day labels, which must exist but need not be sorted or contiguous."""
        date_by_label = {day.label: day.date for day in self.known.values()}
        unknown = [label for label in labels if label not in date_by_label]
        if unknown:
            raise InputError(
                f"day columns without a calendar row: {', '.join(unknown)}"
            )
        dates = {date_by_label[label] for label in labels}
        return replace(self, skipped=tuple(sorted(self.known.keys() - dates))).between(
            min(dates), max(dates)
        )

    def position(self, day: date) -> int:
        """Return the ``day_no`` of a date, negative before the axis. A skipped date maps to the next axis day."""
        return (day - self.first).days - bisect_left(self.skipped, day)

    def day_no(self, day: Column) -> Column:
        """Convert a date column to its position on the axis."""
        offset = F.datediff(day, F.lit(self.first))
        return (
            offset - count_skipped_before(self.skipped, day) if self.skipped else offset
        )

    def date_at(self, day_no: Column) -> Column:
        """Convert a position, which may be past the end of the axis, to a date."""
        if not self.skipped:
            return F.date_add(F.lit(self.first), day_no)
        offsets = arrays.array_literal(
            [(day.date - self.first).days for day in self], "int"
        )
        return F.date_add(
            F.lit(self.first),
            F.coalesce(F.get(offsets, day_no), day_no + len(self.skipped)),
        )

    def holds(self, day: Column) -> Column:
        """Check whether a date is on the axis."""
        in_range = day.between(self.first, self.last)
        return in_range & ~day.isin(*self.skipped) if self.skipped else in_range

    def weeks(self) -> list[Period]:
        """Return the retail weeks, keyed by ``wm_yr_wk``; the first and last may be partial."""
        return self._periods(lambda day: day.week)

    def months(self) -> list[Period]:
        """Return the calendar months, keyed by ``100 * year + month``."""
        return self._periods(lambda day: 100 * day.date.year + day.date.month)

    def quarters(self) -> list[Period]:
        """Return the 13-week periods, with the same keys as `quarter_index`."""
        return self._periods(
            lambda day: (day.date - date(1970, 1, 1)).days // QUARTER_DAYS
        )

    def _periods(self, key_func: Callable[[Day], int]) -> list[Period]:
        groups = ((key, list(days)) for key, days in groupby(self, key_func))
        return [
            Period(key, self.position(days[0].date), len(days)) for key, days in groups
        ]

    def table(self, *columns: str) -> DataFrame:
        """Select calendar columns or ``day_no`` for the days on the axis, normalizing "no event" to null."""
        derived_columns = {
            name: nullify_sentinel(F.col(name))
            for name in EVENT_COLUMNS
            if name in columns
        }
        derived_columns["day_no"] = self.day_no(F.col("date"))
        return (
            self.calendar.filter(self.holds(F.col("date")))
            .withColumns(derived_columns)
            .select(*columns)
        )
