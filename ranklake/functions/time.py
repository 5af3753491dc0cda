"""Day keys and load times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_FORMAT = "yyyyMMdd"


def day_key(ts: Column) -> Column:
    """``yyyyMMdd`` key of a date or timestamp."""
    return F.date_format(ts, DAY_FORMAT)


def day_to_date(day: Column) -> Column:
    """Date of a ``yyyyMMdd`` key."""
    return F.to_date(day, DAY_FORMAT)


def week_start(day: Column) -> Column:
    """Monday of the ISO week of a ``yyyyMMdd`` key, as a ``yyyyMMdd`` key."""
    return F.date_format(F.date_trunc("week", day_to_date(day)), DAY_FORMAT)


def load_timestamp(run_ts: str | None) -> Column:
    """The run's load time as a timestamp literal; the current time when not given."""
    if run_ts is None:
        return F.current_timestamp()
    return F.to_timestamp(F.lit(run_ts))


def utc_date(instant: Column) -> Column:
    """The date of an instant in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))
