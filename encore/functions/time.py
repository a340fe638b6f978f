"""Calendar functions on instants that do not depend on the session time zone.

`to_date(ts)` and `hour(ts)` read the session time zone, which belongs to whoever owns the session.
These helpers compute UTC (or a named zone's) calendar fields from the instant itself, so a report
gives the same days whatever the session is set to. All are built-in expressions and stay inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def _seconds(ts: Column | str) -> Column:
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def zoned_date(ts: Column | str, tz: str) -> Column:
    """Calendar date of an instant in the named time zone, following that zone's rules per instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    # from_utc_timestamp shifts the instant so its UTC wall clock reads as the zone's wall clock.
    return utc_date(F.from_utc_timestamp(col, tz))


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.floor(F.pmod(_seconds(ts), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def iso_weekday(date: Column) -> Column:
    """ISO weekday of a date: 1 = Monday ... 7 = Sunday."""
    return (F.weekday(date) + 1).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from one instant to another, at microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
