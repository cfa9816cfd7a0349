"""Parsing numbers and durations out of run-log strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEADING_DECIMAL = "^\\s*([+-]?[0-9]+(\\.[0-9]*)?|[+-]?\\.[0-9]+)"
DURATION = "^\\s*(?:([0-9]+) days?, )?([0-9]+):([0-9]{1,2}):([0-9]{1,2}(?:\\.[0-9]+)?)\\s*$"


def leading_decimal(s: Column) -> Column:
    """The decimal number a string starts with, e.g. ``'12.80%'`` -> 12.8; else null."""
    m = F.regexp_extract(s, LEADING_DECIMAL, 1)
    return F.when(m != "", m.try_cast("double"))


def duration_seconds(s: Column) -> Column:
    """``'[N day(s), ]H:MM:SS[.ffffff]'`` in seconds; null when it does not match."""
    ok = s.rlike(DURATION)
    days = F.regexp_extract(s, DURATION, 1)
    hours = F.regexp_extract(s, DURATION, 2).try_cast("double")
    mins = F.regexp_extract(s, DURATION, 3).try_cast("double")
    secs = F.regexp_extract(s, DURATION, 4).try_cast("double")
    d = F.when(days == "", F.lit(0.0)).otherwise(days.try_cast("double"))
    return F.when(ok, d * 86400.0 + hours * 3600.0 + mins * 60.0 + secs)


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from one timestamp without zone to another, whatever the session's zone."""
    return (end - start).cast("interval second").cast("decimal(18,6)").cast("double")
