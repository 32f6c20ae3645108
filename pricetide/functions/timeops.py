"""Time-zone aware column functions.

Instants are stored as UTC ``TIMESTAMP``s and the session zone is UTC.  A
series' local wall clock is obtained with ``from_utc_timestamp`` and turned
back into an instant with ``to_utc_timestamp``; the latter resolves an
ambiguous autumn wall time to the earlier instant and moves a non-existent
spring wall time forward by the gap, which is the convention used throughout.
Elapsed-hour arithmetic is done on instants, so a 168-hour horizon never
repeats or skips an instant across a daylight-saving change.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Europe/Madrid"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def series_tz(tz: Column | str = "tz") -> Column:
    """The series time zone, Madrid when the series is not in the catalog."""
    return F.coalesce(_c(tz), F.lit(DEFAULT_TZ))


def local_wall(ts: Column | str, tz: Column | str = "tz") -> Column:
    """Local wall-clock time of an instant, rendered as a UTC timestamp."""
    return F.from_utc_timestamp(_c(ts), _c(tz))


def local_day(ts: Column | str, tz: Column | str = "tz") -> Column:
    """Local calendar date of an instant."""
    return F.to_date(local_wall(ts, tz))


def local_hour(ts: Column | str, tz: Column | str = "tz") -> Column:
    """Local hour of day (0-23) of an instant."""
    return F.hour(local_wall(ts, tz))


def wall_to_instant(wall: Column, tz: Column | str = "tz") -> Column:
    """Instant of a local wall-clock time (earlier instant if ambiguous)."""
    return F.to_utc_timestamp(wall, _c(tz))


def local_midnight(day: Column | str, tz: Column | str = "tz") -> Column:
    """Instant of local 00:00 of a date."""
    return wall_to_instant(_c(day).cast("timestamp"), tz)


def add_hours(ts: Column | str, hours: Column | int) -> Column:
    """Instant plus a number of elapsed hours."""
    n = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", n, _c(ts))


def wall_shift(ts: Column | str, hours: int, tz: Column | str = "tz") -> Column:
    """Instant of the same series' wall clock moved back by ``hours``.

    Used for seasonal lookups: the value one day or one week earlier at the
    same local hour, even when a daylight-saving change lies in between.
    """
    return wall_to_instant(F.timestamp_add("HOUR", F.lit(-hours), local_wall(ts, tz)), tz)


def hours_between(later: Column, earlier: Column) -> Column:
    """Elapsed hours between two instants, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)
