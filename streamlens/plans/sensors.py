"""Jobs over delivered sensor readings (``train_readings``).

``train_readings`` holds ``id, ts (epoch s), temp, seq (arrival offset),
arrived_at``.  A reading delivered twice repeats its row, ``seq`` included;
jobs that count or sequence readings use each ``seq`` once.  Null and NaN
temperatures are kept where a job reports every reading and dropped where a
job compares values.

Each job takes ``(spark, data_dir)`` and returns a DataFrame.  The constants
ending in ``_SQL`` state the same results in plain SQL over views named after
the tables; the tests compare the two.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.numeric import rounded_mean, rounded_ratio
from streamlens.functions.timewin import bucket_start, seconds
from streamlens.operators import alarms, lateness, readings, routing, sketches, windows
from streamlens.operators import sequence as seq_ops
from streamlens.session import require_checkpoint_dir
from streamlens.sources.tables import read_table, stream_table
from streamlens.streaming import live

HOT_SENSOR = "trn-000042"
COLS = ["id", "ts", "temp", "seq"]


def _readings(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "train_readings", cols or COLS)


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.usable_readings(_readings(spark, data_dir))


# --- routing and plain views -------------------------------------------------

def temp_side_output(spark: SparkSession, data_dir: str, threshold: float = 35.0) -> DataFrame:
    """Each reading once, routed ``high`` when hotter than ``threshold``, else ``main``.

    Null and NaN temperatures take the main route.
    """
    df = readings.once_per_delivery(_readings(spark, data_dir))
    hot = readings.has_temp("temp") & (F.col("temp") > F.lit(threshold))
    return routing.route(df, hot, "high").select("id", "ts", "temp", "seq", "route")


TEMP_SIDE_OUTPUT_SQL = """
SELECT DISTINCT id, ts, temp, seq,
       CASE WHEN temp IS NOT NULL AND NOT isnan(temp) AND temp > 35.0 THEN 'high' ELSE 'main' END AS route
FROM train_readings
"""


def partition_custom(spark: SparkSession, data_dir: str, hot_id: str = HOT_SENSOR) -> DataFrame:
    """Readings placed by a rule: the hot sensor in partition 0, all others in 1."""
    # In order, neighbouring rows are alike, and what one partition takes in compresses better.
    df = _readings(spark, data_dir, ["seq", "id"]).sortWithinPartitions("id", "seq")
    rule = F.when(F.col("id") == F.lit(hot_id), F.lit(0)).otherwise(F.lit(1))
    return routing.place_by_rule(df, rule, 2, "partition").select("seq", "id", "partition")


PARTITION_CUSTOM_SQL = """
SELECT seq, id, CASE WHEN id = 'trn-000042' THEN 0 ELSE 1 END AS partition FROM train_readings
"""


def stream_sql_filter(spark: SparkSession, data_dir: str, sensor: str = HOT_SENSOR) -> DataFrame:
    """One sensor's readings, as delivered, selected with SQL over a named view."""
    _readings(spark, data_dir, ["id", "ts", "temp"]).createOrReplaceTempView("readings_view")
    return spark.sql("SELECT id, ts, temp FROM readings_view WHERE id = :sensor", args={"sensor": sensor})


STREAM_SQL_FILTER_SQL = "SELECT id, ts, temp FROM train_readings WHERE id = 'trn-000042'"


def table_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``timed_readings``: readings with event time ``rt`` and a 5 s watermark on it."""
    df = _readings(spark, data_dir, ["id", "ts", "temp"])
    live.with_event_time(df, "5 seconds").createOrReplaceTempView("timed_readings")
    return spark.table("timed_readings")


TABLE_EVENT_TIME_SQL = "SELECT id, ts, temp, make_timestamp(ts * 1000000) AS rt FROM train_readings"


def table_proc_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a processing-time column ``pt`` taken from the arrival clock."""
    df = _readings(spark, data_dir, ["id", "ts", "temp", "arrived_at"])
    return df.select("id", "ts", "temp", F.col("arrived_at").alias("pt"))


TABLE_PROC_TIME_SQL = "SELECT id, ts, temp, arrived_at::TIMESTAMP AS pt FROM train_readings"


def dedupe_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading exactly once, all columns unchanged."""
    return readings.once_per_delivery(_readings(spark, data_dir, ["id", "ts", "temp", "seq", "arrived_at"]))


DEDUPE_REDELIVERED_SQL = "SELECT DISTINCT id, ts, temp, seq, arrived_at::TIMESTAMP AS arrived_at FROM train_readings"


# --- event-time windows ------------------------------------------------------

def _with_rt(df: DataFrame) -> DataFrame:
    return df.withColumn("rt", F.timestamp_seconds("ts"))


def sliding_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hottest reading per sensor over windows of 5 s every 2 s.

    The best reading of each second is found first, so only that one is copied
    into the windows that overlap.  Repeated deliveries cannot change it.
    """
    usable = _readings(spark, data_dir).where(readings.has_temp("temp"))
    best = usable.groupBy("id", "ts").agg(windows.top_row("temp", "seq", ["temp", "seq"]).alias("top")).select(
        "id", "ts", "top.temp", "top.seq")
    return windows.hottest_per_window(_with_rt(best), "id", "rt", "5 seconds", "2 seconds")


SLIDING_WINDOW_MAX_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings WHERE temp IS NOT NULL AND NOT isnan(temp)),
w AS (SELECT r.*, s.s AS ws FROM r, LATERAL (SELECT unnest(range(ts - ts % 2 - 4, ts + 1, 2)) AS s) s
      WHERE s.s > ts - 5),
k AS (SELECT *, row_number() OVER (PARTITION BY id, ws ORDER BY temp DESC, seq) AS rn FROM w)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end,
       ts, temp, seq FROM k WHERE rn = 1
"""


def session_window_max(spark: SparkSession, data_dir: str, gap_s: int = 5) -> DataFrame:
    """Hottest reading per sensor session; sessions close after ``gap_s`` without readings."""
    usable = _readings(spark, data_dir).where(readings.has_temp("temp"))  # copies change no session
    df = windows.session_ids(usable, ["id"], "ts", gap_s, ["ts", "seq"],
                             sized=_readings(spark, data_dir, ["id"]))
    grouped = df.groupBy("id", "session_start").agg(
        F.max("ts").alias("last_ts"), windows.top_row("temp", "seq", ["ts", "temp", "seq"]).alias("top"))
    return grouped.select(
        "id", F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds(F.col("last_ts") + F.lit(gap_s)).alias("session_end"),
        F.col("top.ts").alias("ts"), F.col("top.temp").alias("temp"), F.col("top.seq").alias("seq"))


SESSION_WINDOW_MAX_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings WHERE temp IS NOT NULL AND NOT isnan(temp)),
m AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 5 THEN 0 ELSE 1 END AS st FROM r),
s AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM m),
g AS (SELECT *, min(ts) OVER (PARTITION BY id, sid) AS s0, max(ts) OVER (PARTITION BY id, sid) AS s1,
             row_number() OVER (PARTITION BY id, sid ORDER BY temp DESC, seq) AS rn FROM s)
SELECT id, make_timestamp(s0 * 1000000) AS session_start, make_timestamp((s1 + 5) * 1000000) AS session_end,
       ts, temp, seq FROM g WHERE rn = 1
"""


def group_tumble(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    """Readings and hottest usable temperature per sensor and 10 s window, with the window end."""
    df = _with_rt(readings.once_per_delivery(_readings(spark, data_dir)))
    stats = windows.window_stats(df, "id", "rt", f"{size_s} seconds")
    return stats.select("id", F.col("w.end").alias("window_end"), "cnt", F.col("max_value").alias("max_temp"))


GROUP_TUMBLE_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings)
SELECT id, make_timestamp((ts - ts % 10 + 10) * 1000000) AS window_end, count(*) AS cnt,
       max(CASE WHEN NOT isnan(temp) THEN temp END) AS max_temp
FROM r GROUP BY id, ts - ts % 10
"""


def group_slide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and hottest usable temperature per sensor over 10 s windows every 2 s.

    All readings of one 2 s step share their windows, so they are combined
    before they are copied into them.
    """
    df = readings.once_per_delivery(_readings(spark, data_dir))
    steps = df.groupBy("id", bucket_start("ts", 2).alias("ts")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.when(~F.isnan("temp"), F.col("temp"))).alias("temp"))
    stats = _with_rt(steps).groupBy("id", F.window("rt", "10 seconds", "2 seconds").alias("w")).agg(
        F.sum("n").alias("cnt"), F.max("temp").alias("max_temp"))
    return stats.select("id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "cnt", "max_temp")


GROUP_SLIDE_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings),
w AS (SELECT r.*, s.s AS ws FROM r, LATERAL (SELECT unnest(range(ts - ts % 2 - 8, ts + 1, 2)) AS s) s
      WHERE s.s > ts - 10)
SELECT id, make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 10) * 1000000) AS window_end,
       count(*) AS cnt, max(CASE WHEN NOT isnan(temp) THEN temp END) AS max_temp
FROM w GROUP BY id, ws
"""


def group_session(spark: SparkSession, data_dir: str, gap_s: int = 10) -> DataFrame:
    """Readings and hottest usable temperature per sensor session with a 10 s gap."""
    df = readings.once_per_delivery(_readings(spark, data_dir))
    df = windows.session_ids(df, ["id"], "ts", gap_s, ["ts", "seq"],
                             sized=_readings(spark, data_dir, ["id"]))
    usable = F.when(~F.isnan("temp"), F.col("temp"))
    grouped = df.groupBy("id", "session_start").agg(
        F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("cnt"), F.max(usable).alias("max_temp"))
    return grouped.select(
        "id", F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds(F.col("last_ts") + F.lit(gap_s)).alias("session_end"), "cnt", "max_temp")


GROUP_SESSION_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings),
m AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY id ORDER BY ts, seq) <= 10 THEN 0 ELSE 1 END AS st FROM r),
s AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start, make_timestamp((max(ts) + 10) * 1000000) AS session_end,
       count(*) AS cnt, max(CASE WHEN NOT isnan(temp) THEN temp END) AS max_temp
FROM s GROUP BY id, sid
"""


def hottest_sensors_per_hour(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` hottest sensors of each hour by maximum temperature; ties by id."""
    df = _readings(spark, data_dir, ["id", "ts", "temp"]).where(readings.has_temp("temp"))
    hourly = df.groupBy("id", bucket_start("ts", 3600).alias("hour")).agg(F.max("temp").alias("max_temp"))
    w = Window.partitionBy("hour").orderBy(F.col("max_temp").desc(), F.col("id").asc())
    ranked = hourly.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
    return ranked.select(F.timestamp_seconds("hour").alias("hour_start"), F.col("rank").cast("int"), "id", "max_temp")


HOTTEST_SENSORS_PER_HOUR_SQL = """
WITH h AS (SELECT id, ts - ts % 3600 AS hr, max(temp) AS max_temp FROM train_readings
           WHERE temp IS NOT NULL AND NOT isnan(temp) GROUP BY id, ts - ts % 3600),
k AS (SELECT *, row_number() OVER (PARTITION BY hr ORDER BY max_temp DESC, id) AS rank FROM h)
SELECT make_timestamp(hr * 1000000) AS hour_start, rank::INTEGER AS rank, id, max_temp FROM k WHERE rank <= 3
"""


def approx_temp_quantiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile per sensor and hour, with the exact count."""
    df = _usable(spark, data_dir)
    q = df.groupBy("id", bucket_start("ts", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), sketches.approx_quantiles("temp", [0.5, 0.95]).alias("q"))
    return q.select("id", F.timestamp_seconds("hour").alias("hour_start"), "n",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


# --- moving aggregates and keyed state --------------------------------------

def moving_avg(spark: SparkSession, data_dir: str, preceding: int = 2) -> DataFrame:
    """Mean of each reading and up to two earlier readings of its sensor, in event-time order."""
    frames = _frames(spark, data_dir, preceding)
    return frames.select("id", "ts", "seq", "temp", "avg_temp")


def over_window_sql(spark: SparkSession, data_dir: str, preceding: int = 2) -> DataFrame:
    """Moving average and moving maximum over one shared row frame."""
    return _frames(spark, data_dir, preceding).select("id", "ts", "seq", "avg_temp", "max_temp")


def _frames(spark: SparkSession, data_dir: str, preceding: int) -> DataFrame:
    df = _usable(spark, data_dir)
    chunked, chunk = seq_ops.chunked(df, ["id"], "ts", sized=_readings(spark, data_dir, ["id"]))
    prev = seq_ops.previous(chunked, ["id"], ["ts", "seq"], chunk, ["temp"], preceding, "__p")
    temps = F.concat(F.transform("__p", lambda x: x["temp"]), F.array(F.col("temp")))
    total = F.aggregate(temps, F.lit(0).cast("decimal(28,6)"), lambda a, x: (a + x.cast("decimal(28,6)")).cast("decimal(28,6)"))
    return prev.select(
        "id", "ts", "seq", "temp",
        rounded_ratio(total, F.size(temps), 4).alias("avg_temp"),
        F.array_max(temps).alias("max_temp"))


MOVING_AVG_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings WHERE temp IS NOT NULL AND NOT isnan(temp))
SELECT id, ts, seq, temp,
       round(avg(temp) OVER (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 4) AS avg_temp
FROM r
"""

OVER_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings WHERE temp IS NOT NULL AND NOT isnan(temp))
SELECT id, ts, seq, round(avg(temp) OVER ow, 4) AS avg_temp, max(temp) OVER ow AS max_temp
FROM r WINDOW ow AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def temp_jump_alarms(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Readings that jump by ``threshold`` degrees or more from the sensor's previous reading."""
    return alarms.jump_alarms(_usable(spark, data_dir), threshold, sized=_readings(spark, data_dir, ["id"]))


TEMP_JUMP_ALARMS_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings WHERE temp IS NOT NULL AND NOT isnan(temp)),
p AS (SELECT *, lag(temp) OVER (PARTITION BY id ORDER BY ts, seq) AS prev_temp FROM r)
SELECT id, ts, seq, prev_temp, temp, temp - prev_temp AS jump FROM p WHERE abs(temp - prev_temp) >= 10.0
"""


def jump_alarm_messages(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Jump alarms as topic messages: key = sensor id, value = JSON of the alarm."""
    return alarms.alarm_messages(temp_jump_alarms(spark, data_dir, threshold))


def temp_rise_alarms(spark: SparkSession, data_dir: str, horizon_s: int = 10) -> DataFrame:
    """Runs of strictly rising readings lasting the horizon with at least two readings."""
    return alarms.rise_alarms(_usable(spark, data_dir), horizon_s, sized=_readings(spark, data_dir, ["id"]))


TEMP_RISE_ALARMS_SQL = """
WITH RECURSIVE r AS (
  SELECT DISTINCT id, ts, temp, seq FROM train_readings WHERE temp IS NOT NULL AND NOT isnan(temp)),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts, seq) AS i FROM r),
walk(id, i, ts, temp, run_start, cnt, emit_start, emit_cnt) AS (
  SELECT id, i, ts, temp, ts, 1::BIGINT, NULL::BIGINT, NULL::BIGINT FROM o WHERE i = 1
  UNION ALL
  SELECT o.id, o.i, o.ts, o.temp,
         CASE WHEN o.ts <= w.run_start + 10 AND o.temp > w.temp THEN w.run_start ELSE o.ts END,
         CASE WHEN o.ts <= w.run_start + 10 AND o.temp > w.temp THEN w.cnt + 1 ELSE 1 END,
         CASE WHEN o.ts > w.run_start + 10 THEN w.run_start END,
         CASE WHEN o.ts > w.run_start + 10 THEN w.cnt END
  FROM walk w JOIN o ON o.id = w.id AND o.i = w.i + 1),
last AS (SELECT id, max(i) AS mi FROM o GROUP BY id)
SELECT id, emit_start AS run_start, emit_start + 10 AS deadline, emit_cnt AS count
FROM walk WHERE emit_start IS NOT NULL AND emit_cnt >= 2
UNION ALL
SELECT w.id, w.run_start, w.run_start + 10, w.cnt FROM walk w JOIN last l ON w.id = l.id AND w.i = l.mi
WHERE w.cnt >= 2
"""


def sensor_state_profile(spark: SparkSession, data_dir: str, recent: int = 5) -> DataFrame:
    """Per sensor: last reading, the last five temps, their sum and the reading count."""
    return alarms.state_profile(_usable(spark, data_dir), recent)


SENSOR_STATE_PROFILE_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings WHERE temp IS NOT NULL AND NOT isnan(temp)),
k AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn FROM r),
t AS (SELECT id, list(temp ORDER BY ts, seq) AS recent_temps, sum(temp)::DECIMAL(18,1) AS recent_sum
      FROM k WHERE rn <= 5 GROUP BY id),
l AS (SELECT id, ts AS last_ts, temp AS last_temp FROM k WHERE rn = 1),
c AS (SELECT id, count(*) AS total_count FROM r GROUP BY id)
SELECT l.id, last_ts, last_temp, recent_temps, recent_sum, total_count
FROM l JOIN t USING (id) JOIN c USING (id)
"""


def retract_max_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's running maximum as a changelog of retractions and additions."""
    return alarms.retract_max_changelog(_usable(spark, data_dir), sized=_readings(spark, data_dir, ["id"]))


RETRACT_MAX_CHANGELOG_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings WHERE temp IS NOT NULL AND NOT isnan(temp)),
p AS (SELECT *, max(temp) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
      FROM r)
SELECT id, seq, true AS is_add, temp AS max_temp FROM p WHERE pm IS NULL OR temp > pm
UNION ALL
SELECT id, seq, false AS is_add, pm AS max_temp FROM p WHERE temp > pm
"""


def sensor_minute_health(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Per sensor and minute: counts, missing values, temperature range and mean, and jump alarms."""
    df = readings.once_per_delivery(_readings(spark, data_dir))
    usable = F.when(readings.has_temp("temp"), F.col("temp"))
    rows, chunk = seq_ops.chunked(df, ["id"], "ts", sized=_readings(spark, data_dir, ["id"]))
    marked = seq_ops.last_nonnull(rows, ["id"], ["ts", "seq"], chunk, usable, "last_temp", inclusive=False)
    jumped = F.abs(usable - F.col("last_temp")) >= F.lit(threshold)
    per_minute = marked.groupBy("id", bucket_start("ts", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(F.when(~readings.has_temp("temp"), F.lit(1))).alias("n_missing"),
        F.min(usable).alias("min_temp"), F.max(usable).alias("max_temp"),
        rounded_mean(usable, 4).alias("avg_temp"),
        F.count_if(jumped).alias("n_alarms"))
    return per_minute.select("id", F.timestamp_seconds("minute").alias("minute_start"), "n_readings", "n_missing",
                             "min_temp", "max_temp", "avg_temp", "n_alarms")


SENSOR_MINUTE_HEALTH_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings),
g AS (SELECT *, CASE WHEN abs(temp - lag(temp) OVER (PARTITION BY id ORDER BY ts, seq)) >= 10 THEN 1 ELSE 0 END AS al
      FROM r WHERE temp IS NOT NULL AND NOT isnan(temp)),
a AS (SELECT r.*, coalesce(g.al, 0) AS al,
             CASE WHEN r.temp IS NOT NULL AND NOT isnan(r.temp) THEN r.temp END AS tv
      FROM r LEFT JOIN g USING (seq))
SELECT id, make_timestamp((ts - ts % 60) * 1000000) AS minute_start, count(*) AS n_readings,
       count(*) - count(tv) AS n_missing, min(tv) AS min_temp, max(tv) AS max_temp,
       (floor((2 * sum(round(tv * 1000000)::HUGEINT) + 100 * count(tv)) / (200 * count(tv))) / 10000)::DOUBLE
         AS avg_temp,
       sum(al)::BIGINT AS n_alarms
FROM a GROUP BY id, ts - ts % 60
"""


# --- watermarks and lateness -------------------------------------------------

def _classified(spark: SparkSession, data_dir: str, size_s: int, delay_s: int, lateness_s: int,
                cols: list[str] | None = None) -> DataFrame:
    df = readings.once_per_delivery(_readings(spark, data_dir, cols))
    return lateness.classify(df, "seq", "ts", size_s, delay_s, lateness_s)


def lateness_audit(spark: SparkSession, data_dir: str, size_s: int = 60, delay_s: int = 10,
                   lateness_s: int = 300) -> DataFrame:
    """Each reading's watermark, window end and lateness class."""
    df = _classified(spark, data_dir, size_s, delay_s, lateness_s)
    return df.select("seq", "id", "ts", "wm", "window_end", "status")


LATENESS_AUDIT_SQL = """
WITH r AS (SELECT DISTINCT id, ts, seq FROM train_readings),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10 AS wm,
             ts - ts % 60 + 60 AS window_end FROM r)
SELECT seq, id, ts, wm, window_end,
       CASE WHEN wm IS NULL OR wm < window_end THEN 'on_time'
            WHEN wm < window_end + 300 THEN 'allowed' ELSE 'too_late' END AS status
FROM w
"""


def sensor_late_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and hour: readings on time, allowed late and too late for the 5 s window job."""
    df = _classified(spark, data_dir, 5, 2, 60)
    counts = df.groupBy("id", bucket_start("ts", 3600).alias("hour")).agg(
        F.count(F.when(F.col("status") == lateness.ON_TIME, 1)).alias("n_on_time"),
        F.count(F.when(F.col("status") == lateness.ALLOWED, 1)).alias("n_allowed"),
        F.count(F.when(F.col("status") == lateness.TOO_LATE, 1)).alias("n_too_late"))
    return counts.select("id", F.timestamp_seconds("hour").alias("hour_start"), "n_on_time", "n_allowed", "n_too_late")


SENSOR_LATE_RATE_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT id, ts, seq FROM train_readings),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
             ts - ts % 5 + 5 AS e FROM r)
SELECT id, make_timestamp((ts - ts % 3600) * 1000000) AS hour_start,
       count(*) FILTER (WHERE wm IS NULL OR wm < e) AS n_on_time,
       count(*) FILTER (WHERE wm >= e AND wm < e + 60) AS n_allowed,
       count(*) FILTER (WHERE wm >= e + 60) AS n_too_late
FROM w GROUP BY id, ts - ts % 3600
"""


def late_reading_side_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings later than their window end plus 60 s of allowed lateness."""
    df = _classified(spark, data_dir, 5, 2, 60)
    late = df.where(F.col("status") == lateness.TOO_LATE)
    return late.select("id", "ts", "temp", "seq", F.timestamp_seconds("window_end").alias("window_end"), "wm")


LATE_READING_SIDE_OUTPUT_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
             ts - ts % 5 + 5 AS e FROM r)
SELECT id, ts, temp, seq, make_timestamp(e * 1000000) AS window_end, wm FROM w WHERE wm >= e + 60
"""


def _kept_window_max(df: DataFrame, keep_status: tuple[str, ...], size_s: int) -> DataFrame:
    kept = df.where(F.col("status").isin(*keep_status) & readings.has_temp("temp"))
    grouped = kept.groupBy("id", "window_end").agg(windows.top_row("temp", "seq", ["ts", "temp", "seq"]).alias("top"))
    return grouped.select(
        "id", F.timestamp_seconds(F.col("window_end") - F.lit(size_s)).alias("window_start"),
        F.timestamp_seconds("window_end").alias("window_end"),
        F.col("top.ts").alias("ts"), F.col("top.temp").alias("temp"), F.col("top.seq").alias("seq"))


def custom_watermark_max(spark: SparkSession, data_dir: str, delay: str = "2 seconds",
                         size: str = "5 seconds") -> DataFrame:
    """Hottest reading per sensor and window, dropping rows behind the watermark."""
    size_s, delay_s = seconds(size), seconds(delay)
    df = _classified(spark, data_dir, size_s, delay_s, 0)
    return _kept_window_max(df, (lateness.ON_TIME,), size_s)


def ascending_watermark_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``custom_watermark_max`` with no delay: rows behind the latest timestamp seen may drop."""
    df = _classified(spark, data_dir, 5, 0, 0)
    return _kept_window_max(df, (lateness.ON_TIME,), 5)


def late_data_window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final hottest reading per sensor and window after accepting allowed-late corrections."""
    df = _classified(spark, data_dir, 5, 2, 60)
    return _kept_window_max(df, (lateness.ON_TIME, lateness.ALLOWED), 5)


def _kept_sql(delay: int, keep: str) -> str:
    return f"""
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings),
w AS (SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay} AS wm,
             ts - ts % 5 + 5 AS e FROM r),
k AS (SELECT *, row_number() OVER (PARTITION BY id, e ORDER BY temp DESC, seq) AS rn FROM w
      WHERE temp IS NOT NULL AND NOT isnan(temp) AND {keep})
SELECT id, make_timestamp((e - 5) * 1000000) AS window_start, make_timestamp(e * 1000000) AS window_end, ts, temp, seq
FROM k WHERE rn = 1
"""


CUSTOM_WATERMARK_MAX_SQL = _kept_sql(2, "(wm IS NULL OR e > wm)")
ASCENDING_WATERMARK_MAX_SQL = _kept_sql(0, "(wm IS NULL OR e > wm)")
LATE_DATA_WINDOW_MAX_SQL = _kept_sql(2, "(wm IS NULL OR wm < e + 60)")


# 2200-01-01, later than any reading; a row stamped with it closes a bounded stream.
END_OF_TIME = 7_258_118_400


def sensor_watch_job(spark: SparkSession, data_dir: str, threshold: float = 10.0, silence_s: int = 60,
                     delay: str = live.LATEST_DELIVERY) -> DataFrame:
    """Per-sensor user logic run live over the readings stream, until the input ends.

    A keyed processor passes readings on the ``main`` route, raises ``alarm``
    rows on jumps and ``silent`` rows when a sensor sends nothing for
    ``silence_s``.  Once the table is drained, an end marker moves event time
    past every wait, so the last readings and silences come out too.  Results
    lie under the checkpoint folder, one folder per route.
    """
    live.use_rocksdb_state(spark)
    base = os.path.join(require_checkpoint_dir(spark), f"sensor-watch-{uuid.uuid4().hex}")
    sink, ends = os.path.join(base, "out"), os.path.join(base, "end")
    schema = "id STRING, ts BIGINT, temp DOUBLE, seq BIGINT"
    marker = spark.range(1).select(F.lit("").alias("id"), F.lit(END_OF_TIME).cast("bigint").alias("ts"),
                                   F.lit(None).cast("double").alias("temp"), F.lit(-1).cast("bigint").alias("seq"))
    marker.where(F.lit(False)).write.parquet(ends)
    for closing in (False, True):
        if closing:
            marker.write.mode("append").parquet(ends)
        stream = stream_table(spark, data_dir, "train_readings", COLS).unionByName(
            spark.readStream.schema(schema).parquet(ends))
        live.run_to_parquet(live.sensor_watch(stream, threshold, silence_s, delay), sink,
                            os.path.join(base, "checkpoint"), partition_by="route").awaitTermination()
    return spark.read.parquet(sink).select("route", "id", "seq", "ts", "temp", "emit_ts")


def sensor_silence_gaps(spark: SparkSession, data_dir: str, silence_s: int = 60) -> DataFrame:
    """Silences per sensor: consecutive usable readings more than ``silence_s`` apart.

    The batch form of the silence alerts the live sensor watch raises with
    event-time timers.  One row per gap: id, the last reading before it
    (``silent_from`` epoch seconds, with its seq) and the next reading
    (``resumed_at``), and the gap length in seconds.
    """
    df = _usable(spark, data_dir)
    chunked, chunk = seq_ops.chunked(df, ["id"], "ts", sized=_readings(spark, data_dir, ["id"]))
    prev = seq_ops.previous(chunked, ["id"], ["ts", "seq"], chunk, ["ts", "seq"], 1, "__p")
    p = F.get(F.col("__p"), 0)
    gaps = prev.where(p.isNotNull() & (F.col("ts") - p["ts"] > F.lit(silence_s)))
    return gaps.select("id", p["ts"].alias("silent_from"), p["seq"].alias("last_seq"),
                       F.col("ts").alias("resumed_at"), (F.col("ts") - p["ts"]).alias("gap_s"))


SENSOR_SILENCE_GAPS_SQL = """
WITH r AS (SELECT DISTINCT id, ts, temp, seq FROM train_readings WHERE temp IS NOT NULL AND NOT isnan(temp)),
p AS (SELECT id, lag(ts) OVER w AS silent_from, lag(seq) OVER w AS last_seq, ts AS resumed_at
      FROM r WINDOW w AS (PARTITION BY id ORDER BY ts, seq))
SELECT id, silent_from, last_seq, resumed_at, resumed_at - silent_from AS gap_s FROM p
WHERE resumed_at - silent_from > 60
"""
