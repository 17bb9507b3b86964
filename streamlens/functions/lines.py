"""Parsing raw comma lines ``id,ts,temp`` into typed sensor readings.

A line is split on ``,`` with trailing empty fields dropped.  It is good when
at least three fields remain, field 0 is non-empty, field 1 is an integer in
BIGINT range and field 2 is a decimal number.  Extra fields are ignored.
Nothing is trimmed or case-folded, so spaces or tabs make a line bad: a feed
that needs repair should repair it upstream, visibly, not here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import split_keep_leading

# Patterns a field must match in full: an optionally negative integer for
# the time, and digits with optional fraction and lower-case exponent for the
# temperature.  ``\z`` is the very end; ``$`` would also match before a final line break.
TS_PATTERN = r"^-?[0-9]+\z"
TEMP_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?(e[+-]?[0-9]+)?\z"

# Reasons a line is bad, in the order they are checked.
REASONS = ("too_few_fields", "empty_id", "bad_ts", "bad_temp", "ok")


def parse_fields(line: Column | str, separator: str = ",") -> Column:
    """A struct ``(reason, id, ts, temp)`` for each raw line.

    ``reason`` is ``ok`` for a good line, else the first failed check; the
    typed fields are null unless the line is good.
    """
    fields = split_keep_leading(line, separator)
    f0 = F.get(fields, 0)
    f1 = F.get(fields, 1)
    f2 = F.get(fields, 2)
    ts_val = F.when(f1.rlike(TS_PATTERN), f1.try_cast("bigint"))
    reason = (
        F.when(F.size(fields) < 3, F.lit("too_few_fields"))
        .when(f0 == F.lit(""), F.lit("empty_id"))
        .when(ts_val.isNull(), F.lit("bad_ts"))
        .when(~f2.rlike(TEMP_PATTERN), F.lit("bad_temp"))
        .otherwise(F.lit("ok"))
    )
    good = reason == F.lit("ok")
    return F.struct(
        reason.alias("reason"),
        F.when(good, f0).alias("id"),
        F.when(good, ts_val).alias("ts"),
        F.when(good, f2.try_cast("double")).alias("temp"),
        f0.alias("field0"),
    )


def parse_lines(df: DataFrame, line_col: str = "line", separator: str = ",") -> DataFrame:
    """Add ``valid``, ``reason``, ``id``, ``ts``, ``temp`` and ``field0`` columns."""
    parsed = df.withColumn("__p", parse_fields(line_col, separator))
    return (
        parsed.withColumn("reason", F.col("__p.reason"))
        .withColumn("valid", F.col("__p.reason") == F.lit("ok"))
        .withColumn("id", F.col("__p.id"))
        .withColumn("ts", F.col("__p.ts"))
        .withColumn("temp", F.col("__p.temp"))
        .withColumn("field0", F.col("__p.field0"))
        .drop("__p")
    )
