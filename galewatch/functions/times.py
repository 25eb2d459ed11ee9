"""UTC timestamp and date helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from galewatch.functions import ColumnOrName, column

HOUR = 3600
DAY = 24 * HOUR

_TIMESTAMP_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string as a UTC timestamp, returning null if it is invalid."""
    text = column(text)
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC, truncating fractional seconds."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")


def period_index(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the index of the timestamp's ``period_seconds``-long bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def second_of_day(timestamp: ColumnOrName) -> Column:
    return F.pmod(F.unix_seconds(timestamp), F.lit(DAY))


def on_the_hour(timestamp: ColumnOrName) -> Column:
    return F.unix_seconds(timestamp) % HOUR == 0


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, after truncating both to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_seconds(timestamp: ColumnOrName, seconds: int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * 1_000_000)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(as_utc(dt))


def format_utc_datetime(dt: datetime) -> str:
    """Format a datetime as ``yyyy-MM-dd HH:mm:ss`` in UTC.

    Valid timestamp strings sort chronologically, so a comparison with the result can be pushed
    down to the Parquet scan.
    """
    return as_utc(dt).replace(tzinfo=None).isoformat(" ", "seconds")
