"""Timestamp arithmetic in epoch units, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_US = 3_600_000_000
#: The last millisecond since 1970 that a timestamp holds, in the year 294247.
LAST_MS = (2**63 - 1) // 1000


def period_ms(days: int) -> int:
    """A period of whole 24-hour days in milliseconds (a long: 30 days overflow an int)."""
    return int(days) * DAY_MS


def timestamp_within_range(ms: Column) -> Column:
    """The timestamp of a number of milliseconds since 1970; NULL if it lies beyond ``LAST_MS``."""
    return F.when(ms <= LAST_MS, F.timestamp_millis(ms))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding ``ts``."""
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(HOUR_US)))


def json_timestamp(ts: Column) -> Column:
    """UTC ISO text with six fraction digits, cut to none for .000000 and to three
    when they end in 000, then 'Z'. Requires a UTC session."""
    text = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    text = F.regexp_replace(text, r"\.000000$", "")
    text = F.regexp_replace(text, r"(\.[0-9]{3})000$", "$1")
    return F.concat(text, F.lit("Z"))
