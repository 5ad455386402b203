"""Time expressions: rounding down to a unit multiple and ages against a reference time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds per unit accepted by round_time.
UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def round_time(ts: Column | str, value: int, unit: str) -> Column:
    """``ts`` rounded down to a multiple of ``value`` ``unit``s since the epoch (UTC)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    step = value * UNIT_SECONDS[unit]
    return F.timestamp_seconds(F.floor(F.unix_seconds(c) / step) * step)


def elapsed_us(ts: Column | str, as_of: Column | str) -> Column:
    """Microseconds from ``ts`` to ``as_of`` (negative when ``ts`` is later)."""
    a = F.col(ts) if isinstance(ts, str) else ts
    b = F.col(as_of) if isinstance(as_of, str) else as_of
    return F.unix_micros(b) - F.unix_micros(a)


def older_than(ts: Column | str, as_of: Column | str, seconds: int) -> Column:
    """Whether the age of ``ts`` at ``as_of`` exceeds ``seconds`` (a timeout check)."""
    return elapsed_us(ts, as_of) > F.lit(seconds * 1_000_000)
