"""Time buckets, display formats and zone handling for wall-clock gauge times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def bucket_start(col: Column | str, minutes: int = 15) -> Column:
    """Start of the ``minutes``-long bucket holding a zone-less time, aligned to the hour.

    Built from the wall-clock fields, so it never depends on the session time
    zone, and keeps NULL times as NULL (``window()`` would drop those rows).
    """
    ts = _c(col)
    return F.make_timestamp_ntz(
        F.year(ts),
        F.month(ts),
        F.dayofmonth(ts),
        F.hour(ts),
        F.floor(F.minute(ts) / minutes) * minutes,
        F.lit(0),
    )


def utc_instant(col: Column | str) -> Column:
    """Read a zone-less wall-clock time as a UTC instant (``timestamp``).

    Event-time watermarks need the zoned type; interpreting the wall clock as
    UTC keeps bucket edges aligned to the wall-clock hour in any session zone.
    """
    ts = _c(col)
    seconds = F.date_format(ts, "ss.SSSSSS").cast("decimal(8,6)")
    return F.make_timestamp(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), seconds, F.lit("UTC")
    )


def utc_micros(col: Column | str) -> Column:
    """Microseconds from 1970 to a zone-less time; a plain number, whatever the year."""
    return F.unix_micros(utc_instant(col))


def from_micros(col: Column | str) -> Column:
    """The zone-less time that ``utc_micros`` turned into a number."""
    seconds = (_c(col).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from one wall-clock time to another, in any session zone."""
    # timestamp_diff would first move both times to the session zone.
    gap = _c(end) - _c(start)
    whole = F.extract(F.lit("DAY"), gap) * 86400 + F.extract(F.lit("HOUR"), gap) * 3600
    return (whole + F.extract(F.lit("MINUTE"), gap) * 60 + F.extract(F.lit("SECOND"), gap)).cast("double")


def clock_text(col: Column | str) -> Column:
    """12-hour clock with minutes, such as ``12:07 AM``; seconds are dropped."""
    # Built from the wall-clock fields: date_format would first move the time to the session zone.
    ts = _c(col)
    hour = F.pmod(F.hour(ts) + 11, F.lit(12)) + 1
    half = F.when(F.hour(ts) < 12, " AM").otherwise(" PM")
    return F.when(ts.isNotNull(), F.concat(F.format_string("%02d:%02d", hour, F.minute(ts)), half))


def date_text(col: Column | str) -> Column:
    """Short date such as ``Mar 05, '26``."""
    return F.date_format(F.to_date(_c(col)), "MMM dd, ''yy")
