"""Time rendering that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """A TIMESTAMP as a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def iso_utc_micros(ts: Column) -> Column:
    """ISO-8601 text in UTC with microseconds and offset, e.g. 2025-02-03T10:00:00.123456+00:00."""
    return F.concat(F.date_format(utc_wall_clock(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a TIMESTAMP as yyyy-MM-dd."""
    return F.date_format(utc_wall_clock(ts), "yyyy-MM-dd")
