"""Batch timestamp and batch id helpers. All values are UTC, regardless of the session time zone.

A batch id is a timestamp formatted as ``yyyy-MM-dd_HH-mm-ss``, so string order is chronological.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    timestamp_add,
    translate,
    try_to_timestamp,
    unix_seconds,
    when,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def resolve_batch_instant(instant: datetime | None = None) -> datetime:
    """Return the batch timestamp: ``instant`` or the current time, truncated to seconds."""
    return to_utc(instant or datetime.now(UTC)).replace(microsecond=0)


def parse_instant(text: str | None) -> datetime | None:
    """Parse an ISO 8601 timestamp, returning None if it is missing or invalid."""
    try:
        return to_utc(datetime.fromisoformat(text or ""))
    except (ValueError, OverflowError):
        return None


def from_unix_micros(micros: int | None) -> datetime | None:
    """Convert a collected ``unix_micros`` value to a UTC datetime.

    Unlike a collected timestamp, this value does not depend on the local time zone.
    """
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def format_batch_id(instant: datetime) -> str:
    """Format a datetime as a batch id."""
    return (
        resolve_batch_instant(instant)
        .replace(tzinfo=None)
        .isoformat("_")
        .replace(":", "-")
    )


def parse_batch_id(batch_id: str) -> datetime:
    """Parse a batch id into a UTC datetime."""
    return to_utc(datetime.strptime(batch_id, "%Y-%m-%d_%H-%M-%S"))


def _to_utc_ntz(timestamp: Column | str) -> Column:
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch)


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp column."""
    return _to_utc_ntz(timestamp).cast("date")


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp column as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return _to_utc_ntz(timestamp).cast("string")


def timestamp_to_batch_id(timestamp: Column | str) -> Column:
    """Format a timestamp column as a batch id."""
    return translate(format_utc(timestamp), " :", "_-")


def batch_id_to_timestamp(batch_id: Column) -> Column:
    """Parse a batch id column into a timestamp, or null if the date or time is invalid."""
    timestamp = try_to_timestamp(
        concat(batch_id, lit("Z")), lit("yyyy-MM-dd_HH-mm-ssX")
    )
    return when(~batch_id.startswith("0000"), timestamp)
