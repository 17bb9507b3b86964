"""Tokenising text columns.

Feeds split lines the way a JVM ``String.split`` does: interior and leading
empty tokens are kept and trailing empty tokens are dropped.  So with a space
separator ``"a  b  "`` gives ``["a", "", "b"]``, ``""`` gives ``[""]`` and a
line made only of separators gives ``[]``.  Spark's own ``split`` keeps the
trailing empties, so the trailing separators are stripped first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_keep_leading(col: Column | str, separator: str) -> Column:
    """Split ``col`` on the literal ``separator`` with JVM semantics.

    Returns ``array<string>``; null input gives null.
    """
    c = F.col(col) if isinstance(col, str) else col
    sep = re.escape(separator)
    stripped = F.regexp_replace(c, rf"(?:{sep})+\z", "")
    return (
        F.when(c.isNull(), F.lit(None).cast("array<string>"))
        .when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep, -1))
    )


def first_token(col: Column | str, separator: str = " ") -> Column:
    """The text before the first ``separator``, or all of it when absent."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring_index(c, separator, 1)
