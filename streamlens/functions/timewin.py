"""Epoch-aligned time buckets over event times stored as epoch seconds.

Windows are half-open ``[start, end)`` and aligned to the epoch, as Spark's
``window`` function aligns them.  Sizes are durations with units, such as
``"5 seconds"``; integer helpers take whole seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "ms": 0.001, "millisecond": 0.001, "milliseconds": 0.001,
    "s": 1, "sec": 1, "second": 1, "seconds": 1,
    "min": 60, "minute": 60, "minutes": 60,
    "h": 3600, "hour": 3600, "hours": 3600,
    "day": 86400, "days": 86400,
}


def seconds(duration: str | int) -> int:
    """Whole seconds in a duration such as ``"5 seconds"`` or ``"15 minutes"``.

    Plain integers are refused so that a bare number can never be read in the
    wrong unit.
    """
    if isinstance(duration, bool) or not isinstance(duration, str):
        raise TypeError(f"duration needs a unit, got {duration!r}")
    amount, _, unit = duration.strip().partition(" ")
    factor = _UNITS.get(unit.strip().lower())
    if factor is None:
        raise ValueError(f"unknown unit in {duration!r}")
    total = float(amount) * factor
    if total != int(total) or total <= 0:
        raise ValueError(f"{duration!r} is not a positive whole number of seconds")
    return int(total)


def bucket_start(ts: Column | str, size_s: int) -> Column:
    """Start, in epoch seconds, of the ``size_s`` bucket holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c - F.pmod(c, F.lit(size_s))


def epoch_ts(seconds_col: Column | str) -> Column:
    """Epoch seconds as a UTC TIMESTAMP."""
    c = F.col(seconds_col) if isinstance(seconds_col, str) else seconds_col
    return F.timestamp_seconds(c)
