"""Allowed lateness with a late side output, as two live queries.

Spark drops rows behind the watermark inside its stateful operators and
offers no side output for them.  So the first query tags every row against
the current watermark (``applyInPandasWithState`` without a timeout sees both
late rows and the watermark) and writes the tags; the second reads the
accepted rows and keeps windowed results in update mode, with a watermark of
delay plus allowed lateness, so every allowed late row emits a corrected
window row.  Rows tagged ``too_late`` form the late side output.

Spark's watermark advances once per micro-batch, so the tags follow batch
boundaries: a row is compared with the watermark left by earlier batches.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from streamlens.operators import readings, windows
from streamlens.operators.lateness import ALLOWED, ON_TIME, TOO_LATE

SPREAD = 1024
TAGGED_SCHEMA = "id STRING, ts BIGINT, temp DOUBLE, seq BIGINT, window_end BIGINT, wm BIGINT, status STRING"


def tag_late_rows(stream: DataFrame, size_s: int = 5, delay_s: int = 2, lateness_s: int = 60) -> DataFrame:
    """Each reading with its window end, the watermark it met and its lateness class."""

    def tag(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        wm_ms = state.getCurrentWatermarkMs()
        wm = wm_ms // 1000 if wm_ms and wm_ms > 0 else None
        for pdf in frames:
            out = pdf[["id", "ts", "temp", "seq"]].copy()
            out["window_end"] = out["ts"] - out["ts"] % size_s + size_s
            out["wm"] = wm
            if wm is None:
                out["status"] = ON_TIME
            else:
                out["status"] = [ON_TIME if wm < e else ALLOWED if wm < e + lateness_s else TOO_LATE
                                 for e in out["window_end"].tolist()]
            yield out

    timed = stream.withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", f"{delay_s} seconds")
    # The watermark is the same for all rows, so any even spread will do.
    return timed.withColumn("part", F.pmod(F.xxhash64("seq"), F.lit(SPREAD))).groupBy("part").applyInPandasWithState(
        tag, TAGGED_SCHEMA, "unused INT", "append", GroupStateTimeout.NoTimeout)


def corrected_window_max(accepted: DataFrame, size_s: int = 5, delay_s: int = 2, lateness_s: int = 60) -> DataFrame:
    """Hottest accepted reading per sensor and window, updated by every allowed late row (update mode)."""
    usable = accepted.where(readings.has_temp("temp") & (F.col("status") != F.lit(TOO_LATE)))
    timed = usable.withColumn("rt", F.timestamp_seconds("ts")).withWatermark("rt", f"{delay_s + lateness_s} seconds")
    return windows.hottest_per_window(timed, "id", "rt", f"{size_s} seconds")
