"""Strict parsing of the text times found in transaction and account data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A transaction time is exactly "yyyy-MM-dd HH:mm:ss"; anything else is invalid.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# An account creation time is ISO 8601: date, "T" or one space, time, and an
# optional fraction of 1 to 6 digits.
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
DAY_SECONDS = 86_400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(text: str | Column) -> Column:
    """``timestamp_ntz`` of a real ``yyyy-MM-dd HH:mm:ss`` time, else null.

    Impossible dates (30 February, hour 24, second 60) are null too.
    """
    c = _col(text)
    return F.when(c.rlike(EVENT_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def iso_time(text: str | Column) -> Column:
    """``timestamp_ntz`` of an ISO 8601 date-time with up to 6 fraction digits."""
    c = _col(text)
    return F.when(c.rlike(ISO_TIME_PATTERN), c.try_cast("timestamp_ntz"))


def iso_time_valid(text: str | Column) -> Column:
    """Null for null or empty text, true when it parses, false otherwise."""
    c = _col(text)
    return F.when(c.isNull() | (c == ""), F.lit(None).cast("boolean")).otherwise(iso_time(c).isNotNull())


def epoch_seconds(ts: str | Column) -> Column:
    """Whole seconds since 1970-01-01 of a ``timestamp_ntz``, independent of the session zone."""
    return F.timestamp_diff("SECOND", F.expr(EPOCH), _col(ts))


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH), _col(ts))


def weekday_monday0(ts: str | Column) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(ts))
