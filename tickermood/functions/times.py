"""Post times, written like ``Mon Jan 15 08:50:55 +0000 2024``. Nothing here uses the session's zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    convert_timezone,
    date_from_unix_date,
    expr,
    floor,
    get,
    lit,
    split,
    substr,
    timestamp_add,
    timestamp_seconds,
    try_make_timestamp_ntz,
    try_to_timestamp,
    unix_date,
    unix_seconds,
    weekday,
    when,
)

# English abbreviations used by the feed, in calendar order.
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS

_CREATED_AT_PATTERN = (
    rf"\A[A-Za-z]{{3}} (?:{'|'.join(MONTHS)}) \d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d "
    r"[+-](?:(?:0\d|1[0-7])[0-5]\d|1800) (?!0000)\d{4}\z"
)


def _parse_int(token: Column) -> Column:
    return when(token.rlike(r"\A[+-]?\d{1,9}\z"), token).cast("int")


def _parse_ordinal(token: Column, names: tuple[str, ...]) -> Column:
    ordinals = ", ".join(
        f"'{name}', {number}" for number, name in enumerate(names, start=1)
    )
    return expr(f"map({ordinals})")[token]


def extract_time_parts(created_at: Column) -> dict[str, Column]:
    """Extract the store's six time fields and ``event_date`` without applying the offset or validating ranges.

    ``day`` is the ISO weekday. Fields are parsed independently and are null if missing or malformed.
    """
    parts = split(created_at, " ")
    time_parts = split(get(parts, 3), ":")
    year = _parse_int(get(parts, 5))
    month = _parse_ordinal(get(parts, 1), MONTHS)
    calendar_year = when(year.between(1, 9999), year)
    zero = lit(0)
    midnight = try_make_timestamp_ntz(
        calendar_year, month, _parse_int(get(parts, 2)), zero, zero, zero
    )
    return {
        "year": year,
        "month": month,
        "day": _parse_ordinal(get(parts, 0), WEEKDAYS),
        "hour": _parse_int(get(time_parts, 0)),
        "minute": _parse_int(get(time_parts, 1)),
        "second": _parse_int(get(time_parts, 2)),
        "event_date": midnight.cast("date"),
    }


def parse_created_at(created_at: Column) -> Column:
    """Parse ``created_at`` into a timestamp with its UTC offset applied, or null if malformed."""
    without_weekday = when(
        created_at.rlike(_CREATED_AT_PATTERN), substr(created_at, lit(5))
    )
    return try_to_timestamp(without_weekday, lit("MMM dd HH:mm:ss xx yyyy"))


def get_mention_timestamp() -> Column:
    """Return a stored mention's UTC timestamp, or null if the date is missing or a time field is out of range."""
    hour = col("hour")
    minute = col("minute")
    second = col("second")
    midnight = unix_date("event_date").cast("bigint") * DAY_SECONDS
    is_valid = hour.between(0, 23) & minute.between(0, 59) & second.between(0, 59)
    return timestamp_seconds(
        when(is_valid, midnight + hour * HOUR_SECONDS + minute * 60 + second)
    )


def to_time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def hour_start(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the start of its UTC hour."""
    return timestamp_seconds(to_time_bucket(timestamp, HOUR_SECONDS) * HOUR_SECONDS)


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``."""
    return date_from_unix_date(to_time_bucket(timestamp, DAY_SECONDS).cast("int"))


def local_date(timestamp: Column, timezone: str) -> Column:
    """Return the date of ``timestamp`` in ``timezone``."""
    epoch = expr("timestamp_ntz '1970-01-01 00:00:00'")
    utc_ntz = timestamp_add("SECOND", unix_seconds(timestamp), epoch)
    return convert_timezone(lit("UTC"), lit(timezone), utc_ntz).cast("date")


def get_period(date_col: Column) -> dict[str, Column]:
    """Return a date's *period*: its year, month and ISO weekday. All Mondays in a month share one period."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day": weekday(date_col) + 1,
    }


def get_period_dates(as_of: date) -> list[date]:
    """Return the four or five dates in the same period as ``as_of``."""
    last_day = calendar.monthrange(as_of.year, as_of.month)[1]
    return [
        as_of.replace(day=day)
        for day in range((as_of.day - 1) % 7 + 1, last_day + 1, 7)
    ]


def in_period(as_of: date) -> Column:
    """Return a predicate for stored rows in the period of ``as_of``. It prunes the scan to one partition."""
    in_month = (col("year") == as_of.year) & (col("month") == as_of.month)
    return in_month & (col("day") == as_of.isoweekday())
