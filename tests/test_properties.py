"""Randomised checks of the sequence rules against plain Python models.

Inputs are small and dense (many equal timestamps, repeated values) so that
ties and boundaries come up often; each case runs on the plain per-key path
and with narrow chunks.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from streamlens.operators import alarms, patterns


def rise_model(rows, horizon):
    by_id = defaultdict(list)
    for sid, ts, temp, seq in rows:
        by_id[sid].append((ts, seq, temp))
    out = []
    for sid, rs in by_id.items():
        run = None
        for ts, _seq, temp in sorted(rs):
            if run is not None and ts <= run["deadline"]:
                if temp > run["last"]:
                    run["last"], run["count"] = temp, run["count"] + 1
                    continue
                run = None
            elif run is not None:
                if run["count"] >= 2:
                    out.append((sid, run["start"], run["deadline"], run["count"]))
                run = None
            run = {"start": ts, "deadline": ts + horizon, "last": temp, "count": 1}
        if run is not None and run["count"] >= 2:
            out.append((sid, run["start"], run["deadline"], run["count"]))
    return sorted(out)


def bursts_model(rows, within):
    by_uid = defaultdict(list)
    for login_id, uid, ts, ok in rows:
        if ok:
            by_uid[uid].append((ts, login_id))
    out = []
    for uid, evs in by_uid.items():
        evs.sort()
        for i in range(len(evs)):
            for j in range(i, len(evs)):
                if evs[j][0] - evs[i][0] < within:
                    out.append((uid, evs[i][1], evs[j][1], j - i + 1))
    return sorted(out)


def followed_model(rows, within):
    by_key = defaultdict(list)
    for key, kind, ts, seq in rows:
        by_key[key].append((ts, seq, kind))
    out = []
    for key, evs in by_key.items():
        evs.sort()
        for i, (ts, seq, kind) in enumerate(evs):
            if kind != "start":
                continue
            nxt = next(((t, s) for t, s, k in evs[i + 1:] if k == "end"), None)
            ok = nxt is not None and nxt[0] - ts < within
            out.append((key, seq, nxt[1] if ok else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed", [11, 12, 13])
@pytest.mark.parametrize("chunk_rows", [None, 2])
def test_rise_alarms_follow_the_rules(spark, seed, chunk_rows):
    rng = random.Random(seed)
    rows = [(rng.choice(["a", "b"]), rng.randrange(0, 40), float(rng.randrange(0, 6)), i) for i in range(120)]
    df = spark.createDataFrame(rows, "id STRING, ts BIGINT, temp DOUBLE, seq BIGINT")
    got = sorted(tuple(r) for r in alarms.rise_alarms(df, 5, chunk_rows=chunk_rows).collect())
    assert got == rise_model(rows, 5)


@pytest.mark.parametrize("seed", [21, 22])
@pytest.mark.parametrize("chunk_rows", [None, 1])
def test_bursts_are_every_run_within_the_bound(spark, seed, chunk_rows):
    rng = random.Random(seed)
    rows = [(i, rng.choice([1, 2]), rng.randrange(0, 30), rng.random() < 0.7) for i in range(80)]
    df = spark.createDataFrame(rows, "login_id BIGINT, uid BIGINT, ts BIGINT, ok BOOLEAN")
    out = patterns.runs_within(df, "uid", "ts", "login_id", 4, F.col("ok"), chunk_rows=chunk_rows)
    got = sorted((r["uid"], r["first_login_id"], r["last_login_id"], r["n_events"]) for r in out.collect())
    assert got == bursts_model(rows, 4)


@pytest.mark.parametrize("seed", [31, 32])
@pytest.mark.parametrize("chunk_rows", [None, 2])
def test_followed_by_takes_the_first_later_end(spark, seed, chunk_rows):
    rng = random.Random(seed)
    rows = [(rng.choice([7, 8, 9]), rng.choice(["start", "end", "other"]), rng.randrange(0, 50), i)
            for i in range(90)]
    df = spark.createDataFrame(rows, "k BIGINT, kind STRING, ts BIGINT, seq BIGINT")
    out = patterns.followed_by(df, "k", "ts", "seq", F.col("kind") == "start", F.col("kind") == "end", 10,
                               chunk_rows=chunk_rows)
    got = sorted(((r["k"], r["start_seq"], r["end_seq"]) for r in out.collect()), key=repr)
    assert got == followed_model(rows, 10)


@pytest.mark.parametrize("seed", [41, 42])
@pytest.mark.parametrize("chunk_rows", [None, 5])
def test_rise_alarms_on_long_segments(spark, seed, chunk_rows):
    """Long strictly rising stretches, folded in many short blocks."""
    rng = random.Random(seed)
    rows, seq = [], 0
    for sid in ("a", "b"):
        ts, temp = 0, 0.0
        for _ in range(70):
            ts += rng.choice([0, 1, 1, 2, 3, 7])
            temp = temp + rng.choice([0.5, 1.0]) if rng.random() < 0.9 else temp - 3.0
            rows.append((sid, ts, temp, seq))
            seq += 1
    df = spark.createDataFrame(rows, "id STRING, ts BIGINT, temp DOUBLE, seq BIGINT")
    got = sorted(tuple(r) for r in alarms.rise_alarms(df, 5, chunk_rows=chunk_rows, block_s=4).collect())
    assert got == rise_model(rows, 5)
