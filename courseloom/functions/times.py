"""Timestamp helpers. All times are in UTC, regardless of the session or system time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def to_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def format_file_timestamp(timestamp: datetime) -> str:
    """Format a timestamp for backup and export names, e.g. 20260105_063000."""
    return to_utc(timestamp).strftime("%Y%m%d_%H%M%S")


def truncate_to_seconds(timestamp: Column | str) -> Column:
    """Truncate a timestamp to seconds, the precision of the catalogue's `last_updated` column."""
    return F.date_trunc("second", timestamp)


def last_updated_timestamp(run_time: datetime) -> Column:
    """Return the `last_updated` value for rows written by a run at `run_time`."""
    return F.lit(to_utc(run_time).replace(microsecond=0))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.floor(epoch_seconds / bucket_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket(timestamp, SECONDS_PER_DAY).cast("int"))
