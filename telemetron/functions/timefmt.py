"""Timestamp text as written into index documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def _utc_time(ts: Column) -> Column:
    """``'T'HH:mm:ss.SSS+0000`` in UTC."""
    millis = F.pmod(F.floor(F.unix_micros(ts) / 1000), F.lit(86_400_000))
    parts = (F.floor(millis / 3_600_000), F.floor(millis / 60_000) % 60, F.floor(millis / 1000) % 60, millis % 1000)
    return F.when(ts.isNotNull(), F.format_string("T%02d:%02d:%02d.%03d+0000", *parts))


def document_timestamp(ts: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSS+0000`` in UTC; sub-millisecond digits truncated."""
    return F.concat(utc_date(ts).cast("string"), _utc_time(ts))


def document_timestamp_week_year(ts: Column) -> Column:
    """As :func:`document_timestamp` but with the week-based year (weeks Sunday to Saturday).

    The year printed is the calendar year of the Saturday closing the date's week, so
    the last days of December can print as the next year.
    """
    day = utc_date(ts)
    saturday = F.date_add(day, 7 - F.dayofweek(day))
    return F.concat(F.lpad(F.year(saturday).cast("string"), 4, "0"), F.substring(day.cast("string"), 5, 6), _utc_time(ts))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference in seconds (microsecond resolution) as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
