"""Time arithmetic on epoch milliseconds, independent of the session time zone.

Local clock values are computed as ``TIMESTAMP_NTZ`` wall-clock times with
``convert_timezone``, so the results never depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglake.settings import MS_PER_DAY

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _epoch() -> Column:
    return F.expr(_EPOCH_NTZ)


def utc_wall_clock(ms: Column) -> Column:
    """Epoch milliseconds as a UTC wall-clock ``TIMESTAMP_NTZ``."""
    return F.timestamp_add("MILLISECOND", ms, _epoch())


def wall_clock_to_ms(utc_ntz: Column) -> Column:
    """A UTC wall-clock ``TIMESTAMP_NTZ`` back to epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", _epoch(), utc_ntz)


def local_wall_clock(ms: Column, tz: str) -> Column:
    """The wall-clock time in ``tz`` of the instant ``ms``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall_clock(ms))


def local_to_ms(local_ntz: Column, tz: str) -> Column:
    """The instant of a local wall-clock time; a repeated local hour takes its earlier instant."""
    return wall_clock_to_ms(F.convert_timezone(F.lit(tz), F.lit("UTC"), local_ntz))


def local_floor_ms(ms: Column, tz: str, minutes: int = 60) -> Column:
    """Floor ``ms`` to a multiple of ``minutes`` since local midnight; returns the UTC instant.

    With the default 60 minutes this is the start of the local clock hour.  After
    the spring gap the bucket following 01:00 is 03:00; a repeated autumn hour maps
    to its earlier instant.
    """
    wall = local_wall_clock(ms, tz)
    minute_of_day = F.hour(wall) * 60 + F.minute(wall)
    floored = minute_of_day - minute_of_day % minutes
    start = F.make_timestamp_ntz(
        F.year(wall), F.month(wall), F.dayofmonth(wall),
        (floored / 60).cast("int"), floored % 60, F.lit(0),
    )
    return local_to_ms(start, tz)


def local_path(ms: Column, tz: str, pattern: str = "yyyy/MM/dd/HH") -> Column:
    """Render the local wall-clock time of ``ms`` with a datetime pattern (folder names)."""
    return F.date_format(local_wall_clock(ms, tz), pattern)


def utc_day_floor(ms: Column) -> Column:
    """Floor epoch milliseconds to the start of their UTC day (correct for negative values)."""
    return ms - F.pmod(ms, F.lit(MS_PER_DAY))


def epoch_window_start(ms: Column, window_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms``."""
    return ms - F.pmod(ms, F.lit(window_ms))


def local_hour_start_ms(year: Column, month: Column, day: Column, hour: Column, tz: str) -> Column:
    """The instant at which a local clock hour starts."""
    return local_to_ms(F.make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0)), tz)


def local_date_of(now_ms: int, tz: str) -> _dt.date:
    """The local calendar date of an instant, computed once on the driver."""
    return _dt.datetime.fromtimestamp(now_ms / 1000, tz=ZoneInfo(tz)).date()


def local_midnight_ms(day: Column, tz: str) -> Column:
    """The instant of local midnight at the start of a ``DATE``."""
    return local_to_ms(F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                            F.lit(0), F.lit(0), F.lit(0)), tz)


def spark_datetime_pattern(pattern: str) -> str:
    """Convert a java.text.SimpleDateFormat pattern to a Spark datetime pattern.

    Square brackets are literals there but optional sections in Spark, so they are
    quoted; week-year ``Y`` is taken as calendar year ``y``.
    """
    out = []
    quoted = False
    for ch in pattern:
        if ch == "'":
            quoted = not quoted
            out.append(ch)
        elif not quoted and ch in "[]{}#":
            out.append(f"'{ch}'")
        elif not quoted and ch == "Y":
            out.append("y")
        else:
            out.append(ch)
    return "".join(out)


def local_day_as_utc_ms(now_ms: int, tz: str) -> int:
    """UTC midnight of the local calendar date of ``now_ms`` (the day of records with no usable time)."""
    d = local_date_of(now_ms, tz)
    return int(_dt.datetime(d.year, d.month, d.day, tzinfo=_dt.timezone.utc).timestamp() * 1000)
