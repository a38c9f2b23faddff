"""Timestamp functions that are independent of the session time zone.

Spark's built-in intervals and formats use the session time zone, where a day may have 23 or 25
hours. These functions treat a day as 24 hours and use UTC for all calendar dates.
"""

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    pmod,
    timestamp_micros,
    to_timestamp_ltz,
    translate,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

_RUN_KEY_FORMAT = "yyyyMMdd'T'HHmmss[.SSSSSS]X"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def epoch_millis(dt: datetime) -> int:
    """Return the number of whole milliseconds since the Unix epoch."""
    return (as_utc(dt) - EPOCH) // timedelta(milliseconds=1)


def from_epoch_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def shift_timestamp(timestamp: Column | str, offset: timedelta) -> Column:
    """Add ``offset`` to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(offset))


def floor_timestamp(timestamp: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the Unix epoch."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(interval))))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def run_key(run_time: Column | str) -> Column:
    """Format a run time as a path-safe string, such as ``20250303T020000Z``."""
    return concat(translate(_to_utc_ntz(run_time).cast("string"), " -:", "T"), lit("Z"))


def is_run_key(text: str) -> bool:
    """Return whether ``text`` matches the :func:`run_key` format."""
    return re.fullmatch(r"[0-9]{8}T[0-9]{6}(\.[0-9]{1,6})?Z", text) is not None


def parse_run_key(key: Column | str) -> Column:
    """Parse a :func:`run_key` string back into a timestamp."""
    return to_timestamp_ltz(key, lit(_RUN_KEY_FORMAT))


def _to_utc_ntz(timestamp: Column | str) -> Column:
    since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
