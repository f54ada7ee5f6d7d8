"""Event-time expressions.

Chat exports store a message time ``ts`` as epoch seconds in text, usually
with a six-digit microsecond fraction (``1550781219.984341``).  Everything
here is computed with integer arithmetic on the parsed seconds, so hours,
days and months are UTC whatever the session time zone is, and a fraction
never rounds a time into the next second.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits with an optional fraction of one to six digits.
EPOCH_PATTERN = r"^[0-9]+(\.[0-9]{1,6})?\z"

# Largest second we turn into a time: 9999-12-31 23:59:59 UTC.
MAX_EPOCH_SECONDS = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a ``ts`` text, or null when it is not a time."""
    ts = _col(ts)
    secs = F.substring_index(ts, ".", 1).try_cast("bigint")
    return F.when(ts.rlike(EPOCH_PATTERN) & (secs <= MAX_EPOCH_SECONDS), secs)


def epoch_micros(ts: Column | str) -> Column:
    """Epoch microseconds of a ``ts`` text, or null when it is not a time."""
    ts = _col(ts)
    frac = F.when(
        F.instr(ts, ".") > 0, F.rpad(F.substring_index(ts, ".", -1), 6, "0")
    ).otherwise(F.lit("0"))
    return epoch_seconds(ts) * 1_000_000 + frac.try_cast("bigint")


def event_time(ts: Column | str) -> Column:
    """``ts`` as a timestamp, kept to the microsecond."""
    return F.timestamp_micros(epoch_micros(ts))


def local_time(ts: Column | str, tz: str) -> Column:
    """The event time as a zone-free timestamp on the wall clock of ``tz``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_wall_clock = F.timestamp_add("MICROSECOND", epoch_micros(ts), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock)


def hour_of_day(ts: Column | str, tz: str = "UTC") -> Column:
    """Hour of day, 0-23, as int (UTC unless ``tz`` names a zone); null without a time."""
    if tz == "UTC":
        return F.floor(F.pmod(epoch_seconds(ts), F.lit(86400)) / 3600).cast("int")
    return F.hour(local_time(ts, tz))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of the event time, as a date."""
    return F.date_from_unix_date(F.floor(epoch_seconds(ts) / 86400).cast("int"))


def month_start(ts: Column | str, tz: str = "UTC") -> Column:
    """First day of the calendar month of the event time (UTC unless ``tz``), as a date."""
    if tz == "UTC":
        return F.trunc(utc_day(ts), "month")
    return F.trunc(F.to_date(local_time(ts, tz)), "month")
