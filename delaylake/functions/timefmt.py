"""Rendering instants as UTC text, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Inclusive range of whole epoch seconds a Spark timestamp can hold:
# 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``."""
    return F.convert_timezone(None, F.lit("UTC"), ts.cast("timestamp_ntz"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return utc_wall_clock(ts).cast("date")


def utc_text(ts: Column, pattern: str) -> Column:
    """Format an instant in UTC with a ``date_format`` pattern."""
    return F.date_format(utc_wall_clock(ts), pattern)


def iso_seconds_offset(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+00:00``: whole seconds with an explicit UTC offset."""
    return F.concat(utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))


def iso_no_offset(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]``: UTC, microseconds only when non-zero."""
    whole = utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = utc_text(ts, "SSSSSS")
    return F.when(micros == "000000", whole).otherwise(F.concat(whole, F.lit("."), micros))


def epoch_seconds_to_instant(seconds: Column) -> Column:
    """Epoch seconds (double) truncated toward zero to an instant; NULL outside the timestamp range."""
    whole = seconds.try_cast("bigint")
    return F.when(whole.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND), F.timestamp_seconds(whole))
