"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
SECONDS_PER_DAY = 86_400


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal, such as the run time shared by all rows of a load."""
    return F.lit(to_utc(timestamp))


def utc_date(column: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column) / SECONDS_PER_DAY).cast("int")
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed microseconds, negative if ``end`` is before ``start``."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to exact decimal seconds."""
    return (micros * F.lit(Decimal("0.000001"))).try_cast("decimal(18,6)")


def within_last_days(column: str, as_of: datetime, days: int) -> Column:
    """Check whether a timestamp is within the ``days`` days up to ``as_of`` (bounds inclusive)."""
    return F.col(column).between(
        timestamp_literal(to_utc(as_of) - timedelta(days=days)),
        timestamp_literal(as_of),
    )
