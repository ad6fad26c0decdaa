"""Business dates, statement file locations and zone-free time arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def business_date_for_run(run_date: dt.date, offset_days: int = 1) -> dt.date:
    """The business date a run reports on: the run date minus ``offset_days``."""
    return run_date - dt.timedelta(days=offset_days)


def folder_for(day: dt.date) -> str:
    """The dated folder of a business day, 'YYYY/MM/DD'; every part from ``day``."""
    return day.strftime("%Y/%m/%d")


def stamp_for(day: dt.date) -> str:
    """The file-name date stamp of a business day, 'YYYYMMDD'."""
    return day.strftime("%Y%m%d")


def lit_timestamp(moment: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def month_start(day: Column | str) -> Column:
    """First day of the month of a DATE column."""
    c = F.col(day) if isinstance(day, str) else day
    return F.trunc(c, "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("SECOND", s, e)


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), c)


def day_end(day: Column) -> Column:
    """Midnight after a DATE, as TIMESTAMP_NTZ (a date casts without a zone)."""
    return F.date_add(day, 1).cast("timestamp_ntz")


def days_of(first: dt.date, last: dt.date) -> Column:
    """Array of every date from ``first`` to ``last``, inclusive."""
    return F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))


def to_event_time(ts: Column | str) -> Column:
    """A zone-less timestamp as the instant with the same UTC wall clock.

    Streaming watermarks and windows need TIMESTAMP (an instant); going
    through epoch microseconds keeps the session time zone out of it.
    """
    return F.timestamp_micros(epoch_micros(ts))


def from_event_time(ts: Column | str) -> Column:
    """Back from an event-time instant to the zone-less timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(EPOCH_NTZ))
