"""Snapshot times: strict parsing and exact second arithmetic.

Times carry no zone, so they are ``timestamp_ntz`` and all arithmetic is done
in microseconds, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS', a 'T' allowed as separator, optional fraction of up
# to six digits.
SNAPSHOT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"



def parse_snapshot_time(text: Column, pattern: str = SNAPSHOT_TIME_PATTERN) -> Column:
    """Parse a snapshot time; text not in the expected shape, or not a real
    calendar time, gives null."""
    return F.when(text.rlike(pattern),
                  F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))


def seconds_between(start: Column, end: Column) -> Column:
    """end - start in seconds as a double, microseconds kept; null if either is null."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1_000_000.0)


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of the same wall-clock time."""
    return seconds_between(F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), ts)


def hour_of(ts: Column) -> Column:
    """A wall-clock time truncated to its hour, still without zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))
