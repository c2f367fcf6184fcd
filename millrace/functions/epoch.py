"""Conversions between epoch times, UTC dates and ``timestamp_ntz`` values.

All conversions use plain arithmetic, so results do not depend on the session time zone.
A naive ``datetime`` is interpreted as UTC.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
EPOCH = datetime(1970, 1, 1)


def _to_naive_utc(dt: datetime) -> datetime:
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def epoch_millis(dt: datetime) -> int:
    """Convert ``dt`` to milliseconds since the Unix epoch."""
    return (_to_naive_utc(dt) - EPOCH) // timedelta(milliseconds=1)


def utc_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{_to_naive_utc(dt).isoformat(sep=' ')}'")


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for all 64-bit values."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "int"
    )


def date_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(millis, DAY_MS).try_cast("int"))


def date_from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC date."""
    return F.date_from_unix_date(floor_div(micros, DAY_MS * 1000).cast("int"))


def time_from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, utc_literal(EPOCH))


def time_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``, or null if out of range."""
    return time_from_micros(F.try_multiply(millis, F.lit(1000)))


def micros_from_time(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to epoch microseconds.

    Avoids ``timestampdiff``, which converts through the session time zone and shifts timestamps in a DST gap.
    """
    seconds = (
        (timestamp - utc_literal(EPOCH)).cast("interval second").cast("decimal(20,6)")
    )
    return (seconds * 1_000_000).cast("bigint")


def period_number(millis: Column, boundaries: Sequence[datetime]) -> Column:
    """Bucket an epoch time by ascending ``boundaries``: 1 before the first, 2 from then until the second, and so on."""
    return sum(
        ((millis >= epoch_millis(boundary)).cast("int") for boundary in boundaries),
        F.lit(1),
    )
