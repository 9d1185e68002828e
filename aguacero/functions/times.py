"""Time parsing, formatting and extraction-window arithmetic.

Source times are wall-clock text local to each place (``2024-06-22 9:05``).
They become ``TIMESTAMP_NTZ`` values, so no session zone can shift them.
Request instants are ``TIMESTAMP`` values and are read as UTC wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Accepted shapes of the source time texts.
LOCAL_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{1,2}:\d{2}$"        # yyyy-MM-dd H:mm
MINUTE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"         # yyyy-MM-dd HH:mm
SECOND_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"   # yyyy-MM-dd HH:mm:ss
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"                             # yyyy-MM-dd

# The project's fixed clock: requests are stamped in UTC, places are read at
# UTC-3, and the extraction window starts 5 minutes before that and lasts 1 h.
ZONE_OFFSET = dt.timedelta(hours=3)
WINDOW_LAG = dt.timedelta(minutes=5)
WINDOW_WIDTH = dt.timedelta(hours=1)

# Value used for a missing timestamp after cleaning.
MISSING_TIME = dt.datetime(1900, 1, 1)
MISSING_DATE = dt.date(1900, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: str | Column, pattern: str = LOCAL_TIME_PATTERN) -> Column:
    """Text to ``TIMESTAMP_NTZ``; text not of ``pattern`` or not a real time gives null.

    The regular expression fixes the accepted shape and ``try_cast`` checks
    the calendar, so a bad value never fails the job.
    """
    t = _col(text)
    return F.when(t.rlike(pattern), t.try_cast("timestamp_ntz"))


def parse_local_time(text: str | Column) -> Column:
    """``yyyy-MM-dd H:mm`` (one- or two-digit hour) to ``TIMESTAMP_NTZ``."""
    return parse_wall_clock(text, LOCAL_TIME_PATTERN)


def parse_minute_time(text: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm`` to ``TIMESTAMP_NTZ``."""
    return parse_wall_clock(text, MINUTE_TIME_PATTERN)


def parse_second_time(text: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` to ``TIMESTAMP_NTZ``."""
    return parse_wall_clock(text, SECOND_TIME_PATTERN)


def parse_date(text: str | Column) -> Column:
    """``yyyy-MM-dd`` to ``DATE``; anything else gives null."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def format_time(ts: str | Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def format_date(ts: str | Column) -> Column:
    """Date part as ``yyyy-MM-dd``."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def date_part(ts: str | Column) -> Column:
    """Calendar date of a wall-clock timestamp, with no zone shift."""
    return F.to_date(_col(ts))


def hour_part(ts: str | Column) -> Column:
    """Hour of day, 0 to 23, as ``INT``."""
    return F.hour(_col(ts)).cast("int")


def midnight(ts_or_date: str | Column) -> Column:
    """The date of a value as ``TIMESTAMP_NTZ`` at 00:00."""
    return F.to_date(_col(ts_or_date)).cast("timestamp_ntz")


def utc_wall_clock(spark: SparkSession, instant: str | Column) -> Column:
    """A ``TIMESTAMP`` instant as the UTC wall-clock ``TIMESTAMP_NTZ``.

    Casting to NTZ yields the wall clock of the session zone; converting
    from that zone to UTC makes the result independent of the session.
    """
    zone = spark.conf.get("spark.sql.session.timeZone")
    local = _col(instant).cast("timestamp_ntz")
    if zone in ("UTC", "Etc/UTC", "Z", "+00:00", "GMT"):
        return local
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def interval(delta: dt.timedelta) -> Column:
    """A day-time interval literal."""
    return F.make_dt_interval(F.lit(delta.days), F.lit(delta.seconds // 3600),
                              F.lit(delta.seconds % 3600 // 60), F.lit(delta.seconds % 60))


def window_start(spark: SparkSession, requested_at: str | Column,
                 offset: dt.timedelta = ZONE_OFFSET, lag: dt.timedelta = WINDOW_LAG) -> Column:
    """Start of a fetch's extraction window: the request's UTC wall clock
    moved to the fixed zone and back by the lag."""
    return utc_wall_clock(spark, requested_at) - interval(offset + lag)


def window_end(start: Column, width: dt.timedelta = WINDOW_WIDTH) -> Column:
    """End of the extraction window, ``width`` after its start (inclusive)."""
    return start + interval(width)


def window_bounds_for(as_of: dt.datetime, offset: dt.timedelta = ZONE_OFFSET,
                      lag: dt.timedelta = WINDOW_LAG,
                      width: dt.timedelta = WINDOW_WIDTH) -> tuple[dt.datetime, dt.datetime]:
    """Window of a run started at ``as_of`` (UTC wall clock), as plain values."""
    start = as_of - offset - lag
    return start, start + width


def minutes_between(later: Column, earlier: Column) -> Column:
    """Whole minutes on the wall clock from ``earlier`` to ``later`` (truncated toward zero), in any session zone."""
    passed = later - earlier
    part = lambda name: F.extract(F.lit(name), passed).cast("bigint")
    return part("DAY") * 1440 + part("HOUR") * 60 + part("MINUTE")


def literal(value) -> Column:
    """A literal; naive datetimes become ``TIMESTAMP_NTZ`` with no zone shift."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return F.lit(value)
