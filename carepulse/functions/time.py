"""Date and time arithmetic with the calendar semantics the measures use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``.

    Both instants are truncated to the minute first, so 10:00:59 to 10:01:01
    is one minute and 10:00:01 to 10:00:59 is none.  Computed on epoch
    seconds, so the session time zone plays no part.  NULL if either is NULL.
    """
    return (
        F.floor(F.unix_seconds(end) / 60) - F.floor(F.unix_seconds(start) / 60)
    ).cast("bigint")


def years_between(birth: Column, at: Column) -> Column:
    """Difference of calendar year numbers (not completed years of age)."""
    return (F.year(at) - F.year(birth)).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``."""
    return (F.unix_seconds(end) - F.unix_seconds(start)).cast("bigint")


def add_hours(ts: Column, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), ts)


def in_period(day: Column, start, end) -> Column:
    """Calendar ``day`` within [start, end], both ends inclusive."""
    return day.between(F.lit(start).cast("date"), F.lit(end).cast("date"))
