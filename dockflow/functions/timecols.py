"""UTC calendar helpers that do not depend on the session time zone.

Spark's ``to_date`` and ``hour`` follow ``spark.sql.session.timeZone``.  The jobs here
define days and hours in UTC, so they work on epoch seconds, which are zone-free.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _seconds(ts: Column) -> Column:
    return F.unix_seconds(ts)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(_seconds(ts) / F.lit(3600)) * F.lit(3600))


def utc_floor(ts: Column, seconds: int) -> Column:
    """The timestamp truncated to a multiple of ``seconds`` since the epoch (UTC-aligned)."""
    return F.timestamp_seconds(F.floor(_seconds(ts) / F.lit(seconds)) * F.lit(seconds))


def hour_of_day(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(F.floor(_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def minutes_between(later: Column, earlier: Column) -> Column:
    """(later - earlier) in minutes as a double, microseconds included."""
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / F.lit(60_000_000.0)
