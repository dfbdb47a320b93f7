"""ISO timestamp parsing and calendar fields. All functions use UTC, regardless of the session time zone."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# Morning and evening rush hours, and Spark's dayofweek values for Sunday and Saturday.
RUSH_HOURS = (7, 8, 9, 10, 16, 17, 18, 19)
WEEKEND_DAYS = (1, 7)

_STANDARD_TIMESTAMP_PATTERN = r"^[1-9]\d\d\d-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_MIDNIGHT_FORMAT = "yyyy-MM-dd 00:00:00"


def parse_time(text: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset. Returns null for anything else.

    Spark's cast also accepts a bare year, a bare time of day and zone names, and assumes the session
    time zone. To avoid that, the input is validated by regex and normalised to include seconds and an
    offset. The standard format takes a fast path that is about three times as fast.
    """
    trimmed = F.btrim(text, F.lit(string.whitespace))
    padded_utc = F.concat(
        trimmed,
        F.substr(F.lit(_MIDNIGHT_FORMAT), F.octet_length(trimmed) + 1),
        F.lit("Z"),
    )
    with_seconds = F.regexp_replace(trimmed, r"(?<=[ T]\d\d:\d\d)(?=[Z+-])", ":00")
    normalised = (
        F.when(text.rlike(_STANDARD_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")))
        .when(
            text.rlike(rf"^\s*+{_DATE_PATTERN}(?:{_TIME_PATTERN})?\s*+\z"), padded_utc
        )
        .when(
            text.rlike(rf"^\s*+{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\s*+\z"),
            with_seconds,
        )
    )
    return F.try_to_timestamp(normalised)


def utc_text(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, with fractional seconds if they are nonzero."""
    since_epoch = F.expr("INTERVAL '0.000001' SECOND") * F.unix_micros(timestamp)
    return (F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole epoch seconds; negative if ``end`` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def epoch_day(timestamp: Column) -> Column:
    """Return the number of days since 1970-01-01."""
    return F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")


def start_of_day(day: int) -> Column:
    """Return the start of an epoch day as a constant timestamp, which allows predicate pushdown."""
    return F.timestamp_seconds(F.lit(day * SECONDS_PER_DAY))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date."""
    return F.date_from_unix_date(epoch_day(timestamp))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return (F.pmod(F.unix_seconds(timestamp), F.lit(SECONDS_PER_DAY)) / 3600).cast(
        "int"
    )


def year_and_month(timestamp: Column) -> dict[str, Column]:
    """Return ``pickup_year`` and ``pickup_month``, for use with ``withColumns``."""
    date = utc_date(timestamp)
    return {"pickup_year": F.year(date), "pickup_month": F.month(date)}


def day_of_week(timestamp: Column) -> Column:
    """Return the day of the week, from 1 (Sunday) to 7 (Saturday)."""
    return F.dayofweek(utc_date(timestamp))


def weekend_flag(weekday: Column) -> Column:
    """Return 1 if a :func:`day_of_week` value is Saturday or Sunday, otherwise 0 (including for null)."""
    return F.when(weekday.isin(*WEEKEND_DAYS), 1).otherwise(0)


def rush_hour_flag(hour: Column) -> Column:
    """Return 1 for a rush hour on any day of the week, otherwise 0 (including for null)."""
    return F.when(hour.isin(*RUSH_HOURS), 1).otherwise(0)
