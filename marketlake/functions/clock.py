"""Timestamp and duration helpers.

Every warehouse timestamp is a ``timestamp_ntz`` in UTC, and nothing here depends on the session
time zone. Jobs take the run timestamp as a parameter so that retries write identical rows.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import bround, col, floor, lit, substring, when

# The feed is fetched every six hours.
FETCH_INTERVAL_SECONDS = 6 * 3600
_EPOCH = datetime(1970, 1, 1)


def as_utc(instant: datetime) -> datetime:
    """Convert ``instant`` to a naive UTC datetime. Naive input is assumed to be UTC."""
    return instant.astimezone(UTC).replace(tzinfo=None) if instant.tzinfo else instant


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def stamp(instant: datetime | None) -> Column:
    """Return ``instant`` as a UTC ``timestamp_ntz`` literal, or NULL for None."""
    return lit(instant and as_utc(instant).isoformat()).cast("timestamp_ntz")


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return col(timestamp_col).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def duration_seconds(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole seconds, rounded half to even."""
    return bround(seconds_between(start, end)).try_cast("int")


def fetch_slot(timestamp: Column) -> Column:
    """Return the index of the midnight-aligned six-hour slot containing ``timestamp``."""
    epoch_seconds = seconds_between(stamp(_EPOCH), timestamp)
    return floor(epoch_seconds / FETCH_INTERVAL_SECONDS).cast("bigint")


def slot_start(slot: Column) -> Column:
    """Return the start timestamp for a slot index from ``fetch_slot``."""
    return stamp(_EPOCH) + lit(timedelta(seconds=FETCH_INTERVAL_SECONDS)) * slot


def parse_utc(text: Column) -> Column:
    """Parse a timestamp formatted exactly like ``2025-04-01T05:59:12.345Z``; NULL if invalid."""
    matches_format = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z")
    return when(matches_format, substring(text, 1, 23).try_cast("timestamp_ntz"))
