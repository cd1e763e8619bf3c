"""Time arithmetic on epoch seconds held as DECIMAL(17,7).

Readings carry their measurement and report times as epoch seconds with up to
seven decimals.  DECIMAL(17,7) keeps every digit exactly, so comparisons and
differences are exact; grid arithmetic works on whole seconds or on integer
units of 1e-7 s, never on doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Epoch seconds with seven decimals: ten integer digits cover years 1653-2286.
TIME_TYPE = DecimalType(17, 7)
TIME_DIFF_TYPE = DecimalType(18, 7)
UNITS_PER_SECOND = 10_000_000


def as_time(col: Column) -> Column:
    """Cast a numeric column to the reading time type."""
    return col.cast(TIME_TYPE)


def time_units(col: Column) -> Column:
    """Time as a BIGINT count of 1e-7 s units (exact for DECIMAL(17,7))."""
    return (col * F.lit(UNITS_PER_SECOND)).cast("bigint")


def whole_seconds(col: Column) -> Column:
    """floor(t) as BIGINT: the whole epoch second holding the time."""
    return F.floor(col).cast("bigint")


def floor_to(seconds_col: Column, width: int | Column) -> Column:
    """Start of the [width*j, width*j + width) interval holding whole seconds."""
    return seconds_col - F.pmod(seconds_col, width if isinstance(width, Column) else F.lit(width))


def interval_start(t: Column, width_seconds: int) -> Column:
    """UTC start of the fixed-width interval holding time t, as a timestamp."""
    return F.timestamp_seconds(floor_to(whole_seconds(t), width_seconds))


def hour_start(t: Column) -> Column:
    """UTC hour holding epoch-second time t, as a timestamp."""
    return interval_start(t, 3600)


def utc_day(t: Column) -> Column:
    """UTC calendar date holding epoch-second time t, whatever the session time zone."""
    sec = whole_seconds(t)
    return F.date_from_unix_date(((sec - F.pmod(sec, F.lit(86400))) / 86400).cast("int"))


def epoch_to_timestamp(t: Column) -> Column:
    """Instant floor(t * 1e6) microseconds after the epoch; the 7th decimal is cut toward the past."""
    return F.timestamp_micros(F.floor(t * F.lit(1_000_000)).cast("bigint"))


def timestamp_to_epoch(ts: Column) -> Column:
    """Epoch seconds of a timestamp as DECIMAL(17,7) (microsecond precision)."""
    return (F.unix_micros(ts).cast(DecimalType(20, 0)) / F.lit(1_000_000)).cast(TIME_TYPE)


def format_epoch(t: Column) -> Column:
    """Plain decimal text with exactly seven decimals; NULL stays NULL."""
    return F.call_function("format_number", as_time(t), F.lit("0.0000000"))
