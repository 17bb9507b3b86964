"""The chunked keyed scans against plain Python over random inputs.

Small chunks force many chunk boundaries, including empty chunks and
chunks with fewer rows than the look-back, so the stitching is exercised.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from streamlens.operators import lateness
from streamlens.operators import sequence as seq_ops
from streamlens.plans import sensors, series


def random_rows(seed: int, n: int = 400):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = rng.choice(["hot"] * 6 + ["a", "b", "c", None])
        ts = rng.randrange(0, 200)
        val = rng.choice([None, float(rng.randrange(-5, 30))]) if rng.random() < 0.1 else float(rng.randrange(-5, 30))
        rows.append((key, ts, i, val))
    return rows


def brute(rows):
    by_key = {}
    for r in sorted(rows, key=lambda r: (r[0] or "", r[1], r[2])):
        by_key.setdefault(r[0], []).append(r)
    out = {}
    for key, rs in by_key.items():
        running_max, count, last_marker = None, 0, None
        for j, (k, ts, i, v) in enumerate(rs):
            prev2 = [x[3] for x in rs[max(0, j - 2):j]]
            count += 1
            excl_max = running_max
            if v is not None:
                running_max = v if running_max is None else max(running_max, v)
            marker = i if (v is not None and v > 20) else None
            if marker is not None:
                last_marker = marker
            nxt = next((x[2] for x in rs[j + 1:] if x[3] is not None and x[3] > 20), None)
            out[i] = (count, excl_max, prev2, last_marker, nxt)
    return out


@pytest.mark.parametrize("seed,chunk_rows", [(1, 1), (2, 4), (3, 16), (4, 150)])
def test_scans_match_brute_force(spark, seed, chunk_rows):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "k STRING, ts BIGINT, i BIGINT, v DOUBLE")
    c, chunk = seq_ops.chunked(df, ["k"], "ts", chunk_rows)
    assert chunk == "__chunk"
    order = ["ts", "i"]
    c = seq_ops.running(c, ["k"], order, "__chunk", F.lit(1), "count", "cnt")
    c = seq_ops.running(c, ["k"], order, "__chunk", "v", "max", "mx", inclusive=False)
    c = seq_ops.previous(c, ["k"], order, "__chunk", ["v"], 2, "prev")
    marker = F.when(F.col("v") > 20, F.col("i"))
    c = seq_ops.last_nonnull(c, ["k"], order, "__chunk", marker, "last_m")
    c = seq_ops.last_nonnull(c, ["k"], order, "__chunk", marker, "next_m", inclusive=False, reverse=True)
    want = brute(rows)
    for r in c.collect():
        cnt, mx, prev2, last_m, next_m = want[r["i"]]
        assert r["cnt"] == cnt
        assert r["mx"] == mx
        assert [p["v"] for p in r["prev"]] == prev2
        assert r["last_m"] == last_m
        assert r["next_m"] == next_m


def test_running_watermark_is_global_prefix_max(spark):
    rng = random.Random(7)
    rows = [(i, rng.randrange(0, 1000)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq BIGINT, ts BIGINT")
    out = lateness.running_watermark(df, "seq", "ts", 2, target_rows=7, max_buckets=64)
    got = {r["seq"]: r["wm"] for r in out.collect()}
    seen = None
    for s, ts in rows:
        assert got[s] == (None if seen is None else seen - 2)
        seen = ts if seen is None else max(seen, ts)


def test_a_burst_is_cut_by_its_rows(spark):
    """A key with 90 % of its rows in one hour of a year gets no chunk above twice the target."""
    year = 365 * 86_400
    rng = random.Random(9)
    rows = [("hot", rng.randrange(year)) for _ in range(2_000)] + [("hot", 5_000_000 + rng.randrange(3600)) for _ in range(18_000)]
    rows += [("warm", rng.randrange(100)) for _ in range(900)] + [(None, t) for t in range(1_500)] + [("cold", 5)] * 30
    df = spark.createDataFrame(rows, "k STRING, ts BIGINT")
    chunked, chunk = seq_ops.chunked(df, ["k"], "ts", 500)
    sizes = chunked.groupBy("k", chunk).agg(F.count("*").alias("n"), F.min("ts").alias("a"), F.max("ts").alias("b")).collect()
    assert sum(r["n"] for r in sizes) == len(rows) and max(r["n"] for r in sizes) <= 1000
    assert {r["k"] for r in sizes if r[chunk] > 0} == {"hot", "warm", None}
    for key in ("hot", "warm", None):
        spans = sorted((r[chunk], r["a"], r["b"]) for r in sizes if r["k"] == key)
        assert all(before[2] < after[1] for before, after in zip(spans, spans[1:]))


def test_keys_within_the_target_are_not_cut(spark):
    df = spark.createDataFrame([("a", t) for t in range(100)], "k STRING, ts BIGINT")
    assert seq_ops.chunked(df, ["k"], "ts", 100)[1] is None
    assert seq_ops.chunked(df, ["k"], "ts", 10, sized=df.where("ts < 5"))[1] is None
    assert seq_ops.chunked(df.where("ts < 0"), ["k"], "ts", 1)[1] is None


@pytest.mark.parametrize("seed,chunk_rows", [(1, 1), (2, 4), (3, 150), (4, 1000)])
def test_neighbours_match_brute_force(spark, seed, chunk_rows):
    rows = random_rows(seed)
    df, chunk = seq_ops.chunked(spark.createDataFrame(rows, "k STRING, ts BIGINT, i BIGINT, v DOUBLE"), ["k"], "ts", chunk_rows)
    found = seq_ops.neighbours(df, ["k"], ["ts", "i"], chunk, ["i", "v"], "before", "after").collect()
    ordered, want = sorted(rows, key=lambda r: (r[0] or "", r[1], r[2])), {}
    for left, row, right in zip([(0,), *ordered], ordered, [*ordered[1:], (0,)]):
        want[row[2]] = tuple(other[2:] if other[0] == row[0] else None for other in (left, right))
    assert {r.i: (r.before and tuple(r.before), r.after and tuple(r.after)) for r in found} == want and len(found) == len(rows)


def test_watch_routes_sort_the_readings_once(spark, one_hot_key, tmp_path):
    one_hot_key.write.parquet(str(tmp_path / "train_readings.parquet"))
    plan = series.watch_routes(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1


def exchanged_rows(df):
    """Rows that the plan of ``df`` sends through exchanges, broadcasts aside."""
    df.collect()
    todo, rows = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        if node.getClass().getSimpleName() == "ShuffleExchangeExec":
            rows += node.metrics().apply("shuffleRecordsWritten").value()
        name = node.getClass().getSimpleName()
        inner = [node.executedPlan()] if name == "AdaptiveSparkPlanExec" else [node.plan()] if name.endswith("QueryStageExec") else []
        children = node.children()
        todo += inner + [children.apply(i) for i in range(children.size())]
    return rows


@pytest.fixture
def one_hot_key(spark):
    """300 of 6,300 rows belong to a key that is cut when a chunk has 100 rows."""
    rows = [("hot", t, t, float(t % 7)) for t in range(300)]
    rows += [(f"k{k}", t, 1000 * (k + 1) + t, float(t % 5)) for k in range(100) for t in range(60)]
    return spark.createDataFrame(rows, "id STRING, ts BIGINT, seq BIGINT, temp DOUBLE")


def test_scans_of_a_table_with_a_cut_key_exchange_it_once(one_hot_key):
    rows, chunk = seq_ops.chunked(one_hot_key, ["id"], "ts", 100)
    rows = seq_ops.prev_value(rows, ["id"], ["ts", "seq"], chunk, "temp", "before")
    rows = seq_ops.last_nonnull(rows, ["id"], ["ts", "seq"], chunk, "ts", "next_ts", inclusive=False, reverse=True)
    assert 6_300 <= exchanged_rows(rows) < 2 * 6_300


@pytest.mark.parametrize("job", [sensors.group_session, series.watch_routes])
def test_jobs_exchange_readings_for_copies_and_for_order_only(spark, one_hot_key, tmp_path, job):
    one_hot_key.write.parquet(str(tmp_path / "train_readings.parquet"))
    spark.conf.set(seq_ops.TARGET_ROWS_SETTING, "100")
    try:
        assert exchanged_rows(job(spark, str(tmp_path))) < 3 * 6_300
    finally:
        spark.conf.unset(seq_ops.TARGET_ROWS_SETTING)


def test_placed_readings_lie_together_by_sensor(spark, tmp_path):
    rows = [(f"k{i % 7}", i) for i in range(700)]
    spark.createDataFrame(rows, "id STRING, seq BIGINT").coalesce(1).write.parquet(str(tmp_path / "train_readings.parquet"))
    ids = [r["id"] for r in sensors.partition_custom(spark, str(tmp_path)).collect()]
    assert len(ids) == 700 and sum(a != b for a, b in zip(ids, ids[1:])) == 6
