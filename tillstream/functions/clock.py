"""Timestamp arithmetic that is independent of the session time zone.

A ``timestamp`` argument is a timestamp column name or SQL expression.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

STORE_ZONE = "America/New_York"

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for watermarks and time windows."""
    return (
        f"{to_micros(duration)} microseconds"
        if duration.microseconds
        else f"{duration // SECOND} seconds"
    )


def slot_start(timestamp: str, width: timedelta) -> Column:
    """Return the start, in epoch microseconds, of the slot (tumbling window) containing ``timestamp``."""
    return F.expr(_slot_start_sql(timestamp, width))


def utc_hour(timestamp: str) -> Column:
    return F.expr(f"timestamp_micros({_slot_start_sql(timestamp, HOUR)})")


def utc_date(timestamp: str) -> Column:
    return F.expr(
        f"date_from_unix_date(int({_slot_start_sql(timestamp, DAY)} DIV {to_micros(DAY)}))"
    )


def hour_of_day(timestamp: str) -> Column:
    """Return the UTC hour of day (0-23)."""
    return F.expr(
        f"int(pmod(unix_micros({timestamp}), {to_micros(DAY)}) DIV {to_micros(HOUR)})"
    )


def local_date(timestamp: str, time_zone: str = STORE_ZONE) -> Column:
    return utc_date(f"from_utc_timestamp({timestamp}, '{time_zone}')")


def _slot_start_sql(timestamp: str, width: timedelta) -> str:
    return f"(unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {to_micros(width)}))"
