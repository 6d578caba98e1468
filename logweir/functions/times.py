"""UTC time arithmetic and bucketing.

A *slot* is the index of a fixed-length time bucket since the Unix epoch. Adjacent buckets have
consecutive slots, so lookbacks such as "the previous five minutes" reduce to integer arithmetic.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000


def slot(timestamp: Column | str, seconds: int = MINUTE) -> Column:
    """Return the index of the epoch-aligned bucket containing a timestamp."""
    return floor(unix_seconds(timestamp) / seconds)


def slot_start(slot_index: Column, seconds: int = MINUTE) -> Column:
    """Return the inclusive start timestamp of a slot."""
    return timestamp_seconds(slot_index * seconds)


def slot_end(slot_index: Column, seconds: int = MINUTE) -> Column:
    """Return the exclusive end timestamp of a slot."""
    return slot_start(slot_index + 1, seconds)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned bucket."""
    return slot_start(slot(timestamp, seconds), seconds)


def utc_day(timestamp: Column | str = "timestamp") -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(slot(timestamp, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def as_utc(moment: date | datetime) -> datetime:
    """Convert to UTC. Dates mean UTC midnight and naive datetimes UTC, in any system time zone."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time(), UTC)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)
