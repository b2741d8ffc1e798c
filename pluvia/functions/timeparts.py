"""Calendar and duration expressions over naive (local wall-clock) timestamps.

The inputs are ``TIMESTAMP_NTZ``: wall-clock readings with no zone.  All
arithmetic here subtracts such readings directly, which never converts them
through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, floored.

    One hour early is -1 and 25 hours late is 1.  ``datediff`` would count
    midnights instead, and the days of an interval truncate towards zero, so
    one more is taken off where the difference lies below them.
    """
    apart = later - earlier
    days = F.extract(F.lit("DAY"), apart).cast("int")
    return F.when(apart < F.expr("INTERVAL '0' DAY"), days - (apart < F.make_dt_interval(days)).cast("int")).otherwise(days).cast("long")


def is_weekend(ts: Column) -> Column:
    """Saturday or Sunday (``weekday`` counts Monday as 0); NULL is false."""
    return F.coalesce(F.weekday(ts) >= 5, F.lit(False))


def day_name(ts: Column) -> Column:
    """Full English day name, e.g. 'Monday'."""
    return F.date_format(ts, "EEEE")


def local_epoch_seconds(ts: Column, zone: str) -> Column:
    """Unix seconds of a wall-clock reading taken in ``zone``.

    The reading is converted from ``zone`` to UTC wall clock and counted from
    the epoch.  A local time skipped by a daylight-saving change takes the
    offset in force before it; a repeated one takes the earlier offset.
    """
    utc_wall = F.convert_timezone(F.lit(zone), F.lit("UTC"), ts)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    since = utc_wall - epoch
    part = lambda unit: F.extract(F.lit(unit), since).cast("long")
    return part("DAY") * 86_400 + part("HOUR") * 3600 + part("MINUTE") * 60 + part("SECOND")
