"""Reading times kept as text, turned into wall-clock timestamps.

Live readings write ``yyyy-MM-dd HH:mm:ss`` with an optional fraction; history
writes ``MM/dd/yyyy hh:mm:ss AM|PM``.  Both are read into TIMESTAMP_NTZ from
their parts, so the result never depends on the session time zone.  Text that
does not read gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LIVE_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?\z"
HISTORY_TIME = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) (AM|PM)\z"

EPOCH_TEXT = "1970-01-01 00:00:00"


def _int(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def parse_live_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.fraction]`` to TIMESTAMP_NTZ, else NULL.

    One pattern check, then fixed-position fields (the format is fixed width
    up to the fraction, of which six digits count).  A second of 60 does not read.
    """
    ok = text.rlike(LIVE_TIME) & (_int(text, 18, 2) < 60)
    fraction = F.substring(text, 20, 7)
    seconds = F.concat(F.substring(text, 18, 2), fraction).try_cast("decimal(8,6)")
    return F.when(ok, F.try_make_timestamp_ntz(_int(text, 1, 4), _int(text, 6, 2), _int(text, 9, 2),
                                               _int(text, 12, 2), _int(text, 15, 2), seconds))


def parse_history_time(text: Column) -> Column:
    """``MM/dd/yyyy hh:mm:ss AM|PM`` (12-hour clock, 12 AM is midnight), else NULL."""
    ok = text.rlike(HISTORY_TIME) & (_int(text, 18, 2) < 60)
    h12 = _int(text, 12, 2)
    hour = (h12 % 12) + F.when(F.substring(text, 21, 2) == "PM", 12).otherwise(0)
    valid_hour = (h12 >= 1) & (h12 <= 12)
    return F.when(ok & valid_hour,
                  F.try_make_timestamp_ntz(_int(text, 7, 4), _int(text, 1, 2), _int(text, 4, 2),
                                           hour, _int(text, 15, 2),
                                           F.substring(text, 18, 2).try_cast("decimal(8,6)")))


def history_year(text: Column) -> Column:
    """The four digits after the second slash of a history time, as INT."""
    return F.regexp_extract(text, r"^[^/]*/[^/]*/([0-9]{4})", 1).try_cast("int")


def ntz_epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a wall-clock time read as UTC."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH_TEXT).cast("timestamp_ntz"), ts)


def ltz_epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP (instant)."""
    return F.unix_micros(ts)


def floor_seconds(micros: Column) -> Column:
    """Whole seconds, rounded down, of a microsecond difference."""
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def iso_dow(ts: Column) -> Column:
    """Day of week, 1 = Monday to 7 = Sunday."""
    return ((F.dayofweek(ts) + 5) % 7 + 1).try_cast("int")
