"""Per-sensor stateful logic: jump alarms, rise alarms, state profiles and
retract changelogs, in their batch form.

Each operator reads a sensor's readings in event order ``(ts, seq)`` (or
arrival order for the changelog) through the chunked scans of
``streamlens.operators.sequence``, so a hot sensor is processed by many tasks.
``sized`` may name a table with the same keys that is cheaper to count, such as
the deliveries before copies are removed.  The streaming forms, which keep the same state across micro-batches, are in
``streamlens.streaming.processors``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators import sequence as seq_ops

ORDER = ("ts", "seq")


def jump_alarms(readings: DataFrame, threshold: float = 10.0, key: str = "id",
                chunk_rows: int | None = None, sized: DataFrame | None = None) -> DataFrame:
    """Readings that differ from the sensor's previous reading by ``threshold`` or more.

    Input: usable, deduplicated readings ``(id, ts, temp, seq)``.  The
    previous value always advances, and a real 0.0 is a value.  Columns: id,
    ts, seq, prev_temp, temp, jump.
    """
    marked = with_previous_temp(readings, key, chunk_rows, sized)
    return marked.where(F.abs(F.col("temp") - F.col("prev_temp")) >= F.lit(threshold)).select(
        key, "ts", "seq", "prev_temp", "temp", (F.col("temp") - F.col("prev_temp")).alias("jump"))


def with_previous_temp(readings: DataFrame, key: str = "id", chunk_rows: int | None = None,
                       sized: DataFrame | None = None) -> DataFrame:
    """Add ``prev_temp``, the temperature of the sensor's preceding reading."""
    chunked, chunk = seq_ops.chunked(readings, [key], "ts", chunk_rows, sized=sized)
    return seq_ops.prev_value(chunked, [key], ORDER, chunk, "temp", "prev_temp").drop("__chunk")


def alarm_messages(alarms: DataFrame) -> DataFrame:
    """Jump alarms as topic messages: ``seq``, the sensor id as ``key``, and the alarm as JSON in ``value``."""
    return alarms.select("seq", F.col("id").alias("key"), F.to_json(F.struct("id", "ts", "prev_temp", "temp")).alias("value"))


# Seconds of a rising segment that are folded at a time.
BLOCK_S = 600


def rise_alarms(readings: DataFrame, horizon_s: int = 10, key: str = "id",
                chunk_rows: int | None = None, block_s: int = BLOCK_S,
                sized: DataFrame | None = None) -> DataFrame:
    """Runs of strictly rising readings that last a horizon with two or more readings.

    Rules, per sensor in ``(ts, seq)`` order: with no open run a reading
    opens one (``deadline = ts + horizon``); a reading at or before the
    deadline extends the run when it is hotter than the last one and
    otherwise cancels it (no alarm) and opens a new run; a reading after the
    deadline closes the run and opens a new one.  A run closed by time, or
    open at the end of input, alarms when it holds two or more readings.

    Since every reading either extends the run or opens one, the last value of
    a run is always the previous reading's.  So a reading that is not hotter
    than its predecessor always starts a new run, and between such breaks
    (a strictly rising *segment*) runs only split by deadline: each run takes
    every reading up to its deadline and the next one starts at the first
    reading after it.  Segments are found with the chunked scans.  A segment's
    first run is its readings within the horizon; only what comes later, which
    is rare, has to be folded.  It is counted per second first, which bounds a
    block of ``block_s`` seconds however many readings it holds.  Blocks are
    folded in parallel: ``_open_runs`` tells each which run is open when it starts.

    ``seq`` is unique.  Columns: id, run_start, deadline, count.
    """
    rows, chunk = seq_ops.chunked(readings, [key], "ts", chunk_rows, sized=sized)
    prev = seq_ops.prev_value(rows, [key], ORDER, chunk, "temp", "__prev_temp")
    starts = prev.withColumn(
        "__seg_mark", F.when(F.col("__prev_temp").isNull() | (F.col("temp") <= F.col("__prev_temp")),
                             F.struct("seq", "ts")))
    seg = seq_ops.last_nonnull(starts, [key], ORDER, chunk, "__seg_mark", "segment")
    seg = seq_ops.last_nonnull(seg, [key], ORDER, chunk, "__seg_mark", "__prev_segment", inclusive=False)
    # The reading after a segment tells whether its last run reached the deadline.
    closers = seg.where(F.col("__seg_mark").isNotNull() & F.col("__prev_segment").isNotNull()).select(
        F.col("__prev_segment.seq").alias("segment"), F.col("ts").alias("next_ts"))
    first_ts = F.col("segment.ts")
    seconds = seg.groupBy(key, F.col("segment.seq").alias("segment"), first_ts.alias("start"),
                          F.when(F.col("ts") > first_ts + F.lit(horizon_s), F.col("ts")).alias("ts")).agg(F.count(F.lit(1)).alias("n"))
    # A plain test of ``ts`` would move before the counting and count everything twice.
    first_runs = seconds.where(F.when(F.col("n") > 0, F.col("ts").isNull())).select(key, "segment", "start", F.col("n").alias("count"))
    later = seconds.where(F.when(F.col("n") > 0, F.col("ts").isNotNull()))
    blocks = later.groupBy(key, "segment", F.floor(F.col("ts") / block_s).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("ts", "n"))).alias("seconds"))
    blocks = blocks.join(_open_runs(blocks, horizon_s), ["segment", "block"], "left")

    def closed(acc):
        return F.when(acc["start"].isNull(), acc["runs"]).otherwise(
            F.concat(acc["runs"], F.array(F.struct(acc["start"].alias("start"), acc["n"].alias("n")))))

    def step(acc, second):
        new = acc["start"].isNull() | (second["ts"] > acc["start"] + F.lit(horizon_s))
        return F.when(new, F.struct(second["ts"].alias("start"), second["n"].alias("n"), closed(acc).alias("runs"))).otherwise(
            F.struct(acc["start"].alias("start"), (acc["n"] + second["n"]).alias("n"), acc["runs"].alias("runs")))

    none_yet = F.struct(F.col("open_since").alias("start"), F.lit(0).cast("bigint").alias("n"),
                        F.array().cast("array<struct<start:bigint,n:bigint>>").alias("runs"))
    runs = blocks.select(key, "segment", F.inline(F.aggregate("seconds", none_yet, step, closed)))
    runs = runs.groupBy(key, "segment", "start").agg(F.sum("n").alias("count")).unionByName(first_runs).where("count >= 2")
    deadline = F.col("start") + F.lit(horizon_s)
    return runs.join(closers, "segment", "left").where(F.col("next_ts").isNull() | (F.col("next_ts") > deadline)).select(
        key, F.col("start").alias("run_start"), deadline.alias("deadline"), "count")


def _open_runs(blocks: DataFrame, horizon_s: int) -> DataFrame:
    """``segment, block, open_since``: the start of the run that the blocks before left open, where there are any.

    A run that is still open began at most ``horizon_s`` seconds before the
    block's first reading.  So a block maps each of these few seconds, and the
    case that none is open, to the start of the run that it leaves open itself.
    These maps are made in parallel; only they are followed in order.
    """
    several = F.count(F.lit(1)).over(Window.partitionBy("segment")) > 1
    times = F.transform("seconds", lambda s: s["ts"])
    first = F.get(times, 0)
    begin = F.transform(F.sequence(F.lit(-horizon_s), F.lit(0)), lambda back: first + back)
    left = F.aggregate(times, begin, lambda starts, t: F.transform(
        starts, lambda s: F.when(t > s + F.lit(horizon_s), t).otherwise(s)))
    maps = blocks.withColumn("several", several).where("several").select(
        "segment", "block", first.alias("first"), left.alias("left_open"))

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        rows, since, start = rows.sort_values("block"), [], None
        for first, left_open in zip(rows["first"], rows["left_open"]):
            since.append(start)
            start = left_open[-1 if start is None or start < first - horizon_s else start - first + horizon_s]
        return rows[["segment", "block"]].assign(open_since=pd.array(since, "Int64"))

    return maps.groupBy("segment").applyInPandas(follow, "segment bigint, block bigint, open_since bigint")


def state_profile(readings: DataFrame, recent: int = 5, key: str = "id") -> DataFrame:
    """Per sensor: last reading, the last ``recent`` temps (oldest first), their sum and a count.

    The last-n rows per sensor use a ranked window whose limit Spark applies
    on the map side before the shuffle, so a hot sensor sends only ``recent``
    rows per map task.  Columns: id, last_ts, last_temp, recent_temps,
    recent_sum DECIMAL(18,1), total_count.
    """
    w = Window.partitionBy(key).orderBy(F.col("ts").desc(), F.col("seq").desc())
    latest = readings.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= F.lit(recent))
    tails = latest.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("ts"), F.col("seq"), F.col("temp")))).alias("__r"))
    tails = tails.select(
        key,
        F.element_at("__r", -1)["ts"].alias("last_ts"),
        F.element_at("__r", -1)["temp"].alias("last_temp"),
        F.transform("__r", lambda x: x["temp"]).alias("recent_temps"),
    ).withColumn("recent_sum", F.aggregate("recent_temps", F.lit(0.0), lambda a, x: a + x).cast("decimal(18,1)"))
    counts = readings.groupBy(key).agg(F.count(F.lit(1)).alias("total_count"))
    return tails.join(counts, key).select(key, "last_ts", "last_temp", "recent_temps", "recent_sum", "total_count")


def retract_max_changelog(readings: DataFrame, key: str = "id", order: str = "seq",
                          chunk_rows: int | None = None, sized: DataFrame | None = None) -> DataFrame:
    """The running maximum per sensor as retractions and additions.

    The first reading adds its value; a reading that raises the maximum
    retracts the old maximum and adds the new one, both tagged with its
    ``seq``.  Columns: id, seq, is_add, max_temp.
    """
    chunked, chunk = seq_ops.chunked(readings, [key], order, chunk_rows, sized=sized)
    marked = seq_ops.running(chunked, [key], [order], chunk, "temp", "max", "__prev_max", inclusive=False)
    changes = marked.where(F.col("__prev_max").isNull() | (F.col("temp") > F.col("__prev_max")))
    entries = F.when(
        F.col("__prev_max").isNull(), F.array(F.struct(F.lit(True).alias("is_add"), F.col("temp").alias("max_temp")))
    ).otherwise(F.array(
        F.struct(F.lit(False).alias("is_add"), F.col("__prev_max").alias("max_temp")),
        F.struct(F.lit(True).alias("is_add"), F.col("temp").alias("max_temp"))))
    return changes.select(key, order, F.explode(entries).alias("e")).select(
        key, order, F.col("e.is_add").alias("is_add"), F.col("e.max_temp").alias("max_temp"))
