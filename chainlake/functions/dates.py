"""Calendar arithmetic in UTC, independent of the session's time zone."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY


def epoch_seconds(timestamp: Column | str) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding down."""
    return F.unix_seconds(timestamp)


def floor_to(seconds: Column | str, step: int) -> Column:
    """Round epoch seconds down to a multiple of ``step``."""
    seconds = F.col(seconds) if isinstance(seconds, str) else seconds
    return seconds - F.pmod(seconds, F.lit(step))


def utc_date(seconds: Column | str = "block_time") -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date((floor_to(seconds, DAY) / DAY).cast("int"))


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def utc_midnight_seconds(day: date) -> int:
    """Return the start of a UTC day in epoch seconds."""
    return (day - date(1970, 1, 1)).days * DAY


def parse_day(date_str: str) -> date:
    """Parse a date in strict ``YYYY-MM-DD`` format, raising ``ValueError`` for any other input."""
    if not isinstance(date_str, str) or not re.fullmatch(
        r"[0-9]{4}-[0-9]{2}-[0-9]{2}", date_str
    ):
        raise ValueError(f"expected a date as YYYY-MM-DD, got {date_str!r}")
    return date.fromisoformat(date_str)


def parse_days(date_strings: Iterable[str]) -> list[date]:
    """Parse date strings and return the distinct dates in ascending order."""
    return sorted({parse_day(date_str) for date_str in date_strings})
