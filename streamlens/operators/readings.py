"""Preparing delivered sensor readings.

Readings carry an arrival offset ``seq``; a redelivered reading repeats its
row exactly, ``seq`` included.  Jobs that count or sequence readings use each
reading once.  Temperatures may be null or NaN; a NaN is not a reading value
and never wins a comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def once_per_delivery(df: DataFrame) -> DataFrame:
    """One row per delivery id (``seq`` for readings, ``event_seq`` for orders).

    A redelivery repeats every column of the original, its id included, so
    removing equal rows keeps exactly one row per id.  Grouping on all
    the (already pruned) columns plans as a hash aggregate that combines copies
    on the map side before the shuffle, so a burst of copies of one reading
    never reaches a single task whole; deduplicating on ``key`` alone would
    carry the other columns through a sort-based aggregate instead.
    """
    return df.distinct()


def has_temp(col: str | Column = "temp") -> Column:
    """True for a usable temperature: neither null nor NaN."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def usable_readings(df: DataFrame, temp: str = "temp") -> DataFrame:
    """Distinct deliveries with a usable temperature."""
    return once_per_delivery(df).where(has_temp(temp))
