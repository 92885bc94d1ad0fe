"""Date and timestamp helpers, independent of the session time zone and time parser policy."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    nullif,
    regexp_replace,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    weekday,
)

# Captures the day, month and year of a source date string.
DAY_FIRST_DATE_PATTERN = r"(\d\d?)/(\d\d?)/(?!0000)(\d{4})"
SECONDS_PER_DAY = 86_400


def utc(year: int, month: int, day: int, *time_parts: int) -> datetime:
    """Create a timezone-aware UTC datetime."""
    return datetime(year, month, day, *time_parts, tzinfo=timezone.utc)


def to_micros(moment: datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (moment - utc(1970, 1, 1)) // timedelta(microseconds=1)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime."""
    return utc(1970, 1, 1) + timedelta(microseconds=micros)


def day_first_date(text: Column | str) -> Column:
    """Parse a ``day/month/year`` string, returning null for other formats and invalid dates."""
    # A single regex pass validates and reorders the parts; other input leaves the groups empty and yields "--".
    year_first = regexp_replace(
        text, rf"(?s)\A(?:{DAY_FIRST_DATE_PATTERN}\z|.*)", "$3-$2-$1"
    )
    return nullif(year_first, lit("--")).try_cast("date")


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to its timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def utc_date(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))
