"""Zone-less time arithmetic on wall-clock timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp, as a double.

    The difference is taken on the wall clock, so no session time zone or
    daylight-saving shift enters it.
    """
    t = F.col(c) if isinstance(c, str) else c
    days = F.date_diff(t.cast("date"), F.lit("1970-01-01").cast("date")).cast("double")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.date_part(F.lit("SECOND"), t).cast("double")


def wall_clock_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp, as a whole number."""
    return F.round(wall_clock_seconds(c) * 1_000_000).cast("long")


def instant(c: Column | str) -> Column:
    """The wall-clock time as a timestamp of the time line, exact to the microsecond; event-time windows need one.

    It is the same in every session time zone.
    """
    return F.timestamp_micros(wall_clock_micros(c))
