"""Event-sequence patterns per key, in event-time order, batch form.

* ``times``: two qualifying events within a bound; other events between them
  do not break the pair (the previous qualifying event of the key).
* ``next``: two adjacent events, both qualifying, within a bound; any event
  between breaks the pair (the previous event of the key, whatever it is).
* ``one_or_more``: every run of consecutive qualifying events spanning less
  than the bound.  The output is every such run, so ``n`` close events give
  ``n(n+1)/2`` matches; the work is proportional to that output.
* ``followed_by`` with a timeout: each start event matched to the first later
  end event, or timed out when that is missing or too late.

Bounds are strict: ``last - first < within``.  Orders are unique per key
(event time plus a log id).  All scans go through
``streamlens.operators.sequence`` so that a hot user stays parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators import sequence as seq_ops


def consecutive_pairs(events: DataFrame, key: str, ts: str, event_id: str, within_s: int,
                      qualifies: Column | None = None, adjacent: bool = False,
                      chunk_rows: int | None = None) -> DataFrame:
    """Pairs of consecutive qualifying events of a key with ``second - first < within_s``.

    With ``adjacent=False`` only qualifying events are sequenced (``times``).
    With ``adjacent=True`` all events are sequenced and both of a pair must
    qualify (``next``).  Columns: key, first_<id>, second_<id>, first_ts,
    second_ts.
    """
    q = F.coalesce(qualifies, F.lit(False)) if qualifies is not None else F.lit(True)
    base = events.withColumn("__q", q)
    if not adjacent:
        base = base.where(F.col("__q"))
    chunked, chunk = seq_ops.chunked(base, [key], ts, chunk_rows)
    prev = seq_ops.previous(chunked, [key], [ts, event_id], chunk, [ts, event_id, "__q"], 1, "__p")
    p = F.get(F.col("__p"), 0)
    pairs = prev.where(p.isNotNull() & F.col("__q") & p["__q"] & (F.col(ts) - p[ts] < F.lit(within_s)))
    return pairs.select(
        F.col(key), p[event_id].alias(f"first_{event_id}"), F.col(event_id).alias(f"second_{event_id}"),
        p[ts].alias("first_ts"), F.col(ts).alias("second_ts"))


def runs_within(events: DataFrame, key: str, ts: str, event_id: str, within_s: int,
                qualifies: Column, chunk_rows: int | None = None) -> DataFrame:
    """Every run ``e_i..e_j`` of consecutive qualifying events with ``ts_j - ts_i < within_s``.

    ``ts`` holds whole seconds.  Each qualifying event gets its ordinal in the
    key's order; the last ordinal reachable from event ``i`` is found by
    merging the events with probe rows at ``ts_i + within_s - 1``; the matches
    ``(i, j)`` are then enumerated and ``j`` is looked up by an equi-join on
    ``(key, ordinal)``.  Columns: key, first_<id>, last_<id>, first_ts,
    last_ts, n_events.
    """
    base = events.where(F.coalesce(qualifies, F.lit(False))).select(key, ts, event_id)
    borders = seq_ops.cuts(base, [key], ts, chunk_rows)
    chunk = "__chunk" if borders else None
    chunked = seq_ops.with_chunk(base, [key], ts, borders) if borders else base
    ordered = seq_ops.running(chunked, [key], [ts, event_id], chunk, F.lit(1), "count", "ord").drop("__chunk")
    # Probe rows sort after every event at the same second, so the fill below
    # gives, for each probe, the ordinal of the last event at or before it.
    reach_t = F.col(ts) + F.lit(within_s - 1)
    events_side = ordered.select(key, F.col(ts).alias("__t"), F.lit(0).alias("__kind"),
                                 F.col(event_id).alias("__id"), F.col("ord").alias("__ord"),
                                 F.lit(None).cast("bigint").alias("__from"))
    probes = ordered.select(key, reach_t.alias("__t"), F.lit(1).alias("__kind"),
                            F.col(event_id).alias("__id"), F.lit(None).cast("bigint").alias("__ord"),
                            F.col("ord").alias("__from"))
    merged = events_side.unionByName(probes)
    merged = seq_ops.with_chunk(merged, [key], "__t", borders) if borders else merged
    filled = seq_ops.last_nonnull(merged, [key], ["__t", "__kind", "__id"], chunk, "__ord", "__reach")
    reach = filled.where(F.col("__kind") == 1).select(key, F.col("__from").alias("ord"), "__reach")
    starts = ordered.join(reach, [key, "ord"]).select(
        key, F.col("ord").alias("first_ord"), F.col(event_id).alias(f"first_{event_id}"),
        F.col(ts).alias("first_ts"), F.explode(F.sequence(F.col("ord"), F.col("__reach"))).alias("ord"))
    ends = ordered.select(key, "ord", F.col(event_id).alias(f"last_{event_id}"), F.col(ts).alias("last_ts"))
    return starts.join(ends, [key, "ord"]).select(
        key, f"first_{event_id}", f"last_{event_id}", "first_ts", "last_ts",
        (F.col("ord") - F.col("first_ord") + 1).cast("int").alias("n_events"))


def followed_by(events: DataFrame, key: str, ts: str, event_id: str, is_start: Column, is_end: Column,
                within_s: int, chunk_rows: int | None = None) -> DataFrame:
    """Match each start event with the first later end event of its key.

    A start matches when that end exists and ``end_ts - start_ts <
    within_s``; otherwise it times out.  Two starts may share one end.
    Columns: key, start_<id>, start_ts, end_<id> (null on timeout), end_ts,
    matched.
    """
    marked = events.withColumn("__start", F.coalesce(is_start, F.lit(False))).withColumn(
        "__end", F.coalesce(is_end, F.lit(False))).where(F.col("__start") | F.col("__end"))
    chunked, chunk = seq_ops.chunked(marked, [key], ts, chunk_rows)
    end_mark = F.when(F.col("__end"), F.struct(F.col(ts).alias("t"), F.col(event_id).alias("i")))
    nxt = seq_ops.last_nonnull(chunked, [key], [ts, event_id], chunk, end_mark, "__next",
                               inclusive=False, reverse=True)
    starts = nxt.where(F.col("__start"))
    matched = F.col("__next").isNotNull() & (F.col("__next.t") - F.col(ts) < F.lit(within_s))
    return starts.select(
        F.col(key), F.col(event_id).alias(f"start_{event_id}"), F.col(ts).alias("start_ts"),
        F.when(matched, F.col("__next.i")).alias(f"end_{event_id}"),
        F.when(matched, F.col("__next.t")).alias("end_ts"),
        matched.alias("matched"))
