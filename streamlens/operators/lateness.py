"""Watermarks, late rows and allowed lateness over a table of deliveries.

A streaming watermark is the largest event time seen so far minus a delay.
Over a table that records arrival order, the same quantity is a *running
maximum over all keys*: for each row, the largest event time among rows that
arrived before it, minus the delay.  That lets a batch job audit what a live
job with the same settings would accept, correct or drop.

A single global running maximum would put every row in one task.  Instead the
arrival order is cut into ranges (buckets); each bucket takes its own running
maximum in parallel, and a small per-bucket table carries the maximum of all
earlier buckets.  The bucket table has at most ``max_buckets`` rows, so it is
broadcast back safely.

Classification, for a row whose window ends at ``end``:

* ``on_time``  when the watermark is null or ``wm < end``;
* ``allowed``  when ``end <= wm < end + lateness`` (the window is closed but
  still accepts corrections);
* ``too_late`` otherwise; such rows go to the late side output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.timewin import bucket_start
from streamlens.operators import sequence as seq_ops

ON_TIME, ALLOWED, TOO_LATE = "on_time", "allowed", "too_late"

# Bound on arrival buckets; the broadcast carry table never exceeds it.
MAX_BUCKETS = 1 << 16


def running_watermark(df: DataFrame, arrival: str, event_time: str, delay_s: int,
                      out: str = "wm", target_rows: int | None = None,
                      max_buckets: int = MAX_BUCKETS) -> DataFrame:
    """Add ``out``: max ``event_time`` over rows with a smaller ``arrival``, minus ``delay_s``.

    ``arrival`` must be unique per row (deduplicate deliveries first).  The
    first row gets null.
    """
    bucketed, bucket = seq_ops.in_ranges(df, arrival, target_rows, max_buckets, "__bucket")
    marked = seq_ops.running(bucketed, [], [arrival], bucket, event_time, "max", "__seen", inclusive=False)
    return marked.withColumn(out, (F.col("__seen") - F.lit(delay_s)).cast("bigint")).drop("__seen", "__bucket")


def window_end(ts: str | Column, size_s: int) -> Column:
    """End, in epoch seconds, of the tumbling ``size_s`` window holding ``ts``."""
    return bucket_start(ts, size_s) + F.lit(size_s)


def lateness_status(wm: str | Column, end: str | Column, lateness_s: int) -> Column:
    """``on_time``, ``allowed`` or ``too_late`` for a row against its watermark."""
    w = F.col(wm) if isinstance(wm, str) else wm
    e = F.col(end) if isinstance(end, str) else end
    return (
        F.when(w.isNull() | (w < e), F.lit(ON_TIME))
        .when(w < e + F.lit(lateness_s), F.lit(ALLOWED))
        .otherwise(F.lit(TOO_LATE))
    )


def classify(df: DataFrame, arrival: str, event_time: str, size_s: int, delay_s: int,
             lateness_s: int) -> DataFrame:
    """Add ``wm``, ``window_end`` (epoch seconds) and ``status`` to each row."""
    marked = running_watermark(df, arrival, event_time, delay_s)
    return (
        marked.withColumn("window_end", window_end(event_time, size_s))
        .withColumn("status", lateness_status("wm", "window_end", lateness_s))
    )
