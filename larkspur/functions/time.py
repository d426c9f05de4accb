"""Time expressions that do not depend on the session time zone.

Timestamps are compared and bucketed through their microseconds since the
epoch, so a day or a 15-minute bucket is always a UTC one.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(_col(ts))


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def monday_of(day: str | Column) -> Column:
    """The Monday starting the week of a date."""
    d = _col(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def time_bucket(ts: str | Column, width_micros: int) -> Column:
    """Floor a timestamp to a multiple of ``width_micros`` since the epoch."""
    return F.timestamp_micros(F.floor(micros(ts) / width_micros) * width_micros)


def bucket_index(ts: str | Column, width_micros: int) -> Column:
    """Integer index of the epoch-aligned bucket a timestamp falls in."""
    return F.floor(micros(ts) / width_micros)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional seconds."""
    return (micros(end) - micros(start)) / MICROS_PER_SECOND


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in fractional minutes."""
    return (micros(end) - micros(start)) / MICROS_PER_MINUTE


def utc_timestamp(value: str | datetime) -> Column:
    """A timestamp literal read as UTC, whatever the session zone."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    delta = value - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(delta // timedelta(microseconds=1)))
