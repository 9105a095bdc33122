"""Hourly bucketing and calendar features, in UTC.

Hourly tables store ``hour`` as the number of hours since the Unix epoch. Integers reduce gaps, consecutive runs
and range windows to simple arithmetic; ``hour_start`` converts them back to timestamps.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from hazegrid.functions.cells import as_column

MICROS_PER_HOUR = 3_600_000_000

# Local hours at +05:30 begin at this minute of the UTC hour.
LOCAL_HOUR_MINUTE = 30


def hour_number(timestamp: Column | str, start_minute: int = 0) -> Column:
    """Return the epoch hour containing the timestamp, with hours starting at ``start_minute``."""
    return F.floor((F.unix_seconds(timestamp) - 60 * start_minute) / 3600)


def hour_start(hour: Column | str = "hour", start_minute: int = 0) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(as_column(hour) * 3600 + 60 * start_minute)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def exceeds_interval(
    end: Column | str, start: Column | str, duration: timedelta
) -> Column:
    """Check whether ``end`` is more than ``duration`` after ``start``."""
    return F.unix_micros(end) - F.unix_micros(start) > duration // timedelta(
        microseconds=1
    )


def as_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def is_on_days(column: str, days: Collection[date]) -> Column:
    """Check whether a timestamp or date falls on one of ``days``. The extra range predicate enables data skipping."""
    if not days:
        return F.lit(False)
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    range_predicate = (
        f"{column} >= DATE '{min(days)}' AND {column} < DATE '{max(days)}' + 1"
    )
    return F.expr(f"{range_predicate} AND date({column}) IN ({date_literals})")


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC rather than system local time."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def weekday_name(timestamp: Column | str) -> Column:
    """Return the English weekday name, such as ``Monday``."""
    names = F.split(
        F.lit("Monday Tuesday Wednesday Thursday Friday Saturday Sunday"), " "
    )
    return F.get(names, F.weekday(timestamp))


def month_label(timestamp: Column | str) -> Column:
    """Format a timestamp as year and month, such as ``2026-01``."""
    return F.date_format(timestamp, "yyyy-MM")


def calendar_features(timestamp: Column | str) -> dict[str, Column]:
    """Return the calendar columns for the harmonized table, using ISO week numbers."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": F.dayofmonth(timestamp),
        "hour": F.hour(timestamp),
        "minute": F.minute(timestamp),
        "day_of_week": weekday_name(timestamp),
        "week_of_year": F.weekofyear(timestamp),
    }


def date_features(timestamp: Column | str) -> dict[str, Column]:
    """Return the calendar columns for the cleaned tables."""
    return {
        "date": F.to_date(timestamp),
        "hour_utc": F.hour(timestamp),
        "month": month_label(timestamp),
        "day_of_week": weekday_name(timestamp),
    }
