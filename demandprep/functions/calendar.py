"""Expressions on dates and on the retail calendar's columns."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandprep.settings import SNAP_FLAGS

SATURDAY = 5
SECONDS_PER_DAY = 86_400
QUARTER_DAYS = 91


def to_indicator(condition: Column) -> Column:
    """1 where the condition holds; 0 where it fails or is unknown."""
    return F.when(condition, 1).otherwise(0).cast("tinyint")


def day_of_week(date: Column) -> Column:
    """Monday is 0 and Sunday is 6."""
    return F.weekday(date).cast("tinyint")


def month_of_year(date: Column) -> Column:
    """January is 1."""
    return F.month(date).cast("tinyint")


def is_weekend(date: Column) -> Column:
    """1 on Saturday and Sunday."""
    return to_indicator(F.weekday(date) >= SATURDAY)


def is_holiday(event: Column) -> Column:
    """1 on a day with an event of any type."""
    return to_indicator(event.isNotNull())


def snap_flag(state: Column) -> Column:
    """1 on the food-benefit days of the row's own state; reads the calendar's flag columns."""
    own_flag = F.coalesce(
        *(F.when(state == code, F.col(name)) for code, name in SNAP_FLAGS.items())
    )
    return to_indicator(own_flag == 1)


def inclusive_days(first: Column, last: Column) -> Column:
    """The length of a period that includes both its bounds."""
    return F.datediff(last, first) + 1


def period_end(first: Column, days: int, latest: Column) -> Column:
    """The last date of a period of ``days`` days, cut off at ``latest``."""
    return F.least(F.date_add(first, days - 1), latest)


def utc_date(moment: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def quarter_index(date: Column) -> Column:
    """The number of a date's period of 13 weeks, counted from 1970."""
    return F.floor(F.unix_date(date) / QUARTER_DAYS).cast("int")


def microseconds(duration: timedelta) -> int:
    """A duration in the unit of timestamps."""
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """A duration as windows and watermarks take it."""
    return f"{microseconds(duration)} microseconds"


def add_duration(moment: Column, duration: timedelta) -> Column:
    """A timestamp after this much elapsed time. Adding an interval would follow the session's summer time."""
    return F.timestamp_micros(F.unix_micros(moment) + microseconds(duration))


def time_bucket_index(moment: Column, width: timedelta) -> Column:
    """The number of a timestamp's slot, when time from 1970 on is cut into slots of this width."""
    elapsed = F.unix_micros(moment)
    size = F.lit(microseconds(width))
    return F.call_function("div", elapsed - F.pmod(elapsed, size), size)
