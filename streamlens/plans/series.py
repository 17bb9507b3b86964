"""Per-sensor histories: watch routes, even minute series and overheating episodes.

All jobs use each delivered reading once, drop null and NaN temperatures and
take a sensor's readings in ``(ts, seq)`` order, however late they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.timewin import bucket_start
from streamlens.operators import readings
from streamlens.operators import sequence as seq_ops
from streamlens.sources.tables import read_table

ORDER = ["ts", "seq"]


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.usable_readings(read_table(spark, data_dir, "train_readings", ["id", "ts", "temp", "seq"]))


def watch_routes(spark: SparkSession, data_dir: str, threshold: float = 10.0, silence_s: int = 60) -> DataFrame:
    """Every reading on route ``main``, jumps on ``alarm`` and sensors that fall silent on ``silent``.

    ``emit_ts`` is the event time at which a row is due.  The end of the input
    counts as silence.  ``streamlens.streaming.live.sensor_watch`` gives the
    same rows on a live stream.
    """
    rows, chunk = seq_ops.chunked(_usable(spark, data_dir), ["id"], "ts", sized=read_table(spark, data_dir, "train_readings", ["id"]))
    rows = seq_ops.neighbours(rows, ["id"], ORDER, chunk, ["ts", "temp"], "before", "after")
    # Equal temperatures never alarm, whatever the threshold (infinities included).
    jumped = (F.abs(F.col("temp") - F.col("before.temp")) >= F.lit(threshold)) & (F.col("temp") != F.col("before.temp"))
    fell_silent = F.col("after").isNull() | (F.col("after.ts") - F.col("ts") > F.lit(silence_s))

    def due(route: str, delay_s: int = 0):
        return F.struct(F.lit(route).alias("route"), (F.col("ts") + F.lit(delay_s)).alias("emit_ts"))

    routes = F.array_compact(F.array(
        due("main"), F.when(jumped, due("alarm")), F.when(fell_silent, due("silent", silence_s))))
    return rows.select("id", "seq", "ts", "temp", F.explode(routes).alias("r")).select(
        "r.route", "id", "seq", "ts", "temp", "r.emit_ts")


WATCH_ROUTES_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings WHERE temp IS NOT NULL AND NOT isnan(temp)),
n AS (SELECT *, lag(temp) OVER w AS pt, lead(ts) OVER w AS nt FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT 'main' AS route, id, seq, ts, temp, ts AS emit_ts FROM n
UNION ALL SELECT 'alarm', id, seq, ts, temp, ts FROM n WHERE abs(temp - pt) >= 10 AND temp <> pt
UNION ALL SELECT 'silent', id, seq, ts, temp, ts + 60 FROM n WHERE nt IS NULL OR nt - ts > 60
"""


def minute_series(spark: SparkSession, data_dir: str, step_s: int = 60) -> DataFrame:
    """One temperature per sensor and minute, gaps filled with the last known value.

    Readings are combined per minute before anything is ordered, so the scan
    that finds each gap only sees one row per sensor and minute with readings.
    """
    latest = F.max_by("temp", F.struct("ts", "seq"))
    minutes = _usable(spark, data_dir).groupBy("id", bucket_start("ts", step_s).alias("minute")).agg(
        F.count(F.lit(1)).alias("n"), latest.alias("temp"))
    following = F.lead("minute").over(Window.partitionBy("id").orderBy("minute"))
    filled = minutes.withColumn("until", F.coalesce(following - F.lit(step_s), F.col("minute"))).select(
        "id", "minute", "n", "temp", F.explode(F.sequence("minute", "until", F.lit(step_s).cast("bigint"))).alias("at"))
    return filled.select(
        "id", F.timestamp_seconds("at").alias("minute_start"),
        F.when(F.col("at") == F.col("minute"), F.col("n")).otherwise(F.lit(0)).cast("bigint").alias("n_readings"),
        "temp")


MINUTE_SERIES_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings WHERE temp IS NOT NULL AND NOT isnan(temp)),
k AS (SELECT *, ts - ts % 60 AS m, row_number() OVER (PARTITION BY id, ts - ts % 60 ORDER BY ts DESC, seq DESC) AS rn,
             count(*) OVER (PARTITION BY id, ts - ts % 60) AS n FROM r),
s AS (SELECT id, unnest(range(min(m), max(m) + 60, 60)) AS m FROM k GROUP BY id),
j AS (SELECT s.id, s.m, k.n, k.temp FROM s LEFT JOIN k ON k.id = s.id AND k.m = s.m AND k.rn = 1)
SELECT id, make_timestamp(m * 1000000) AS minute_start, coalesce(n, 0)::BIGINT AS n_readings,
       last_value(temp IGNORE NULLS) OVER (PARTITION BY id ORDER BY m) AS temp
FROM j
"""


def overheat_episodes(spark: SparkSession, data_dir: str, limit: float = 35.0) -> DataFrame:
    """Unbroken runs of readings hotter than ``limit``, and when the sensor was back to normal.

    The readings of one run share the next reading that is not hot, so one
    backward scan names each run and the rest is an aggregate.
    """
    rows, chunk = seq_ops.chunked(_usable(spark, data_dir), ["id"], "ts", sized=read_table(spark, data_dir, "train_readings", ["id"]))
    hot = F.col("temp") > F.lit(limit)
    rows = seq_ops.last_nonnull(rows, ["id"], ORDER, chunk, F.when(~hot, F.struct("ts", "seq")), "recovery",
                                inclusive=False, reverse=True)
    runs = rows.where(hot).groupBy("id", "recovery").agg(
        F.min(F.struct("ts", "seq")).alias("first"), F.max("ts").alias("last_hot_ts"),
        F.count(F.lit(1)).alias("n_readings"), F.max("temp").alias("max_temp"))
    return runs.select("id", F.col("first.seq").alias("first_seq"), F.col("first.ts").alias("start_ts"), "last_hot_ts",
                       "n_readings", "max_temp", F.col("recovery.ts").alias("recovered_ts"))


OVERHEAT_EPISODES_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings WHERE temp IS NOT NULL AND NOT isnan(temp)),
n AS (SELECT *, lead(ts) OVER w AS nt, count(*) FILTER (WHERE temp <= 35.0) OVER w AS cool
      FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, arg_min(seq, (ts, seq)) AS first_seq, min(ts) AS start_ts, max(ts) AS last_hot_ts,
       count(*) AS n_readings, max(temp) AS max_temp,
       max(struct_pack(t := ts, s := seq, nt := nt)).nt AS recovered_ts
FROM n WHERE temp > 35.0 GROUP BY id, cool
"""
