"""Exact rounding of means.

A mean of values with few decimals often ends exactly half-way at the
rounding digit (``37.79375`` to four places).  In binary floating point that
half may fall just below or above, so the rounded result would depend on
summation order.  Averaging in decimal arithmetic keeps the half exact, and
rounding is then half-up, the same on every run and every partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precision for averaging: 22 integer digits and 6 decimals are exact for
# readings with up to six decimals.
_EXACT = "decimal(28,6)"


def rounded_mean(col: str | Column, places: int = 4) -> Column:
    """Aggregate: mean of ``col`` rounded half-up to ``places``, as DOUBLE."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(F.avg(c.cast(_EXACT)), places).cast("double")


def rounded_ratio(total: Column, count: Column, places: int = 4) -> Column:
    """``total / count`` rounded half-up to ``places``, as DOUBLE, from exact decimals."""
    return F.round(total.cast(_EXACT) / count.cast(_EXACT), places).cast("double")
