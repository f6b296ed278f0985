"""UTC timestamp helpers that are independent of the Spark session and Python process time zones."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_from_unix_date, expr, get, timestamp_micros

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# Sentinel end-of-validity timestamp for a version that has not been superseded.
OPEN_END = datetime(9999, 12, 31, tzinfo=UTC)

DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds, as returned by Spark's ``unix_micros``, to a UTC datetime."""
    return EPOCH + micros * MICROSECOND


def to_micros(moment: datetime) -> int:
    """Convert a datetime to epoch microseconds."""
    return (as_utc(moment) - EPOCH) // MICROSECOND


def _timestamp_literal_sql(moment: datetime) -> str:
    return f"timestamp_micros({to_micros(moment)})"


def instant(moment: datetime) -> Column:
    """Return a timestamp literal."""
    return expr(_timestamp_literal_sql(moment))


def timestamp_array(timestamps: Iterable[datetime]) -> Column:
    """Return an array literal of timestamps in ascending order."""
    return expr(
        f"CAST(array({', '.join(map(_timestamp_literal_sql, sorted(timestamps)))}) AS ARRAY<TIMESTAMP>)"
    )


def first_after(timestamps: Column, moment: Column) -> Column:
    """Return the first timestamp after ``moment`` in an ascending array, or null if there is none."""
    return get(F.filter(timestamps, lambda ts: ts > moment), 0)


def entries_in_range(timestamps: Column, start: Column, end: Column) -> Column:
    """Filter an array to the range ``[start, end)``. A null bound leaves that side unbounded."""
    return F.filter(
        timestamps,
        lambda ts: (start.isNull() | (ts >= start)) & (end.isNull() | (ts < end)),
    )


def period_number(column: str, period: timedelta) -> Column:
    """Return the number of whole periods between the epoch and a timestamp."""
    micros = f"unix_micros({column})"
    period_micros = period // MICROSECOND
    return expr(f"({micros} - pmod({micros}, {period_micros})) DIV {period_micros}")


def period_start(column: str, period: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return timestamp_micros(period_number(column, period) * (period // MICROSECOND))


def utc_date(column: str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(period_number(column, DAY).cast("int"))


def end_of_utc_day(date_column: str) -> Column:
    """Return the last microsecond of a UTC calendar date."""
    return expr(
        f"timestamp_micros((unix_date({date_column}) + 1L) * {DAY // MICROSECOND} - 1)"
    )


def format_utc(column: str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD hh:mm:ss`` in UTC."""
    return expr(
        f"CAST(timestampadd(SECOND, unix_seconds({column}), TIMESTAMP_NTZ '1970-01-01') AS STRING)"
    )


def micros_between(start: str, end: str) -> Column:
    """Return the signed difference ``end - start`` in whole microseconds."""
    return expr(f"unix_micros({end}) - unix_micros({start})")


def seconds_between(start: str, end: str) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return micros_between(start, end) / 1e6
