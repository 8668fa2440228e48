"""Conversions between epoch time and the market's local time (UTC+8).

All conversions use arithmetic on dates and TIMESTAMP_NTZ values, so they are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    greatest,
    least,
    lit,
    month,
    timestamp_add,
    trunc,
    year,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000
UTC_OFFSET_SECONDS = 8 * SECONDS_PER_HOUR

_LOCAL_EPOCH = (
    f"(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL {UTC_OFFSET_SECONDS} SECONDS)"
)

_MAX_SECONDS = 9 * 10**12

# 2000-01-01 and 2100-01-01 in epoch seconds.
_VALID_EPOCH_RANGE = (946_684_800, 4_102_444_800)


def local_time(epoch_column: str) -> Column:
    """Convert epoch seconds to a local timestamp without a time zone."""
    return timestamp_add(
        "SECOND", _safe_epoch_seconds(epoch_column), expr(_LOCAL_EPOCH)
    )


def local_date(epoch_column: str) -> Column:
    """Convert epoch seconds to a local date."""
    return _epoch_to_local_date(_safe_epoch_seconds(epoch_column))


def epoch_micros(timestamp_column: str) -> Column:
    """Convert a local timestamp to epoch microseconds, preserving fractional seconds."""
    return expr(
        f"(`{timestamp_column}` - {_LOCAL_EPOCH}) div INTERVAL '0.000001' SECOND"
    )


def seconds_to_micros(epoch_column: str) -> Column:
    """Convert epoch seconds to microseconds, for comparison with `epoch_micros`."""
    return _safe_epoch_seconds(epoch_column) * MICROS_PER_SECOND


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return trunc(day, "week")


def month_start(day: Column | str) -> Column:
    """Return the first day of the month containing `day`."""
    return trunc(day, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def to_partition_date(epoch_column: str) -> Column:
    """Return the partition date, clamped to between 2000-01-01 and 2100-01-01. Nulls map to the lower bound."""
    earliest, latest = _VALID_EPOCH_RANGE
    return _epoch_to_local_date(
        least(greatest(epoch_column, lit(earliest)), lit(latest))
    )


def _safe_epoch_seconds(epoch_column: str) -> Column:
    """Replace values that would overflow a timestamp with null, so corrupt times don't fail the job."""
    return expr(
        f"IF({epoch_column} BETWEEN -{_MAX_SECONDS} AND {_MAX_SECONDS}, {epoch_column}, NULL)"
    )


def _epoch_to_local_date(seconds: Column) -> Column:
    return date_from_unix_date(
        floor((seconds + UTC_OFFSET_SECONDS) / SECONDS_PER_DAY).cast("int")
    )
