"""Jobs over login attempts (``login_events``: login_id, uid, ip, status, ts).

A failure is ``status = 'fail'`` exactly: ``FAIL``, ``fail `` and null are
not failures.  Addresses compare verbatim.  Per user, events are ordered by
``(ts, login_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.timewin import bucket_start
from streamlens.operators import graph, joins, patterns, windows
from streamlens.sources.tables import read_table

COLS = ["login_id", "uid", "ip", "status", "ts"]


def _logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_events", COLS)


def _is_fail() -> F.Column:
    return F.col("status") == F.lit("fail")


def fail_twice(spark: SparkSession, data_dir: str, within_s: int = 5) -> DataFrame:
    """Consecutive failures of a user less than ``within_s`` apart; successes between do not matter."""
    pairs = patterns.consecutive_pairs(_logins(spark, data_dir), "uid", "ts", "login_id", within_s, _is_fail())
    return pairs.select("uid", "first_login_id", F.col("second_login_id"), "first_ts", "second_ts")


FAIL_TWICE_SQL = """
WITH f AS (SELECT * FROM login_events WHERE status = 'fail'),
p AS (SELECT uid, lag(login_id) OVER w AS first_login_id, login_id AS second_login_id,
             lag(ts) OVER w AS first_ts, ts AS second_ts
      FROM f WINDOW w AS (PARTITION BY uid ORDER BY ts, login_id))
SELECT * FROM p WHERE first_ts IS NOT NULL AND second_ts - first_ts < 5
"""


def fail_next(spark: SparkSession, data_dir: str, within_s: int = 5) -> DataFrame:
    """Two adjacent events of a user, both failures, less than ``within_s`` apart."""
    pairs = patterns.consecutive_pairs(_logins(spark, data_dir), "uid", "ts", "login_id", within_s, _is_fail(),
                                       adjacent=True)
    return pairs.select("uid", "first_login_id", "second_login_id", "first_ts", "second_ts")


FAIL_NEXT_SQL = """
WITH p AS (SELECT uid, lag(login_id) OVER w AS first_login_id, login_id AS second_login_id,
                  lag(ts) OVER w AS first_ts, ts AS second_ts,
                  lag(status) OVER w AS s1, status AS s2
           FROM login_events WINDOW w AS (PARTITION BY uid ORDER BY ts, login_id))
SELECT uid, first_login_id, second_login_id, first_ts, second_ts FROM p
WHERE s1 = 'fail' AND s2 = 'fail' AND second_ts - first_ts < 5
"""


def fail_bursts(spark: SparkSession, data_dir: str, within_s: int = 5, prefix: str = "192") -> DataFrame:
    """Every run of consecutive failures from ``prefix`` addresses spanning under ``within_s``."""
    qualifies = _is_fail() & F.col("ip").startswith(prefix)
    return patterns.runs_within(_logins(spark, data_dir), "uid", "ts", "login_id", within_s, qualifies)


FAIL_BURSTS_SQL = """
WITH q AS (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY ts, login_id) AS k
           FROM login_events WHERE status = 'fail' AND starts_with(ip, '192'))
SELECT a.uid, a.login_id AS first_login_id, b.login_id AS last_login_id, a.ts AS first_ts, b.ts AS last_ts,
       (b.k - a.k + 1)::INTEGER AS n_events
FROM q a JOIN q b ON a.uid = b.uid AND b.k >= a.k AND b.ts - a.ts < 5
"""


def burst_user_report(spark: SparkSession, data_dir: str, within_s: int = 5) -> DataFrame:
    """Users with failure pairs: match count, first match time, and profile name and city."""
    pairs = fail_twice(spark, data_dir, within_s)
    per_user = pairs.groupBy("uid").agg(F.count(F.lit(1)).alias("n_matches"), F.min("first_ts").alias("first_match_ts"))
    profiles = read_table(spark, data_dir, "user_profiles", ["id", "name", "city"])
    enriched = joins.enrich(per_user, profiles, "uid", "id", ["name", "city"])
    return enriched.select("uid", "n_matches", "first_match_ts", "name", "city")


BURST_USER_REPORT_SQL = """
WITH f AS (SELECT * FROM login_events WHERE status = 'fail'),
p AS (SELECT uid, lag(ts) OVER (PARTITION BY uid ORDER BY ts, login_id) AS t0, ts AS t1 FROM f),
m AS (SELECT uid, count(*) AS n_matches, min(t0) AS first_match_ts FROM p WHERE t1 - t0 < 5 GROUP BY uid)
SELECT m.uid, n_matches, first_match_ts, u.name, u.city FROM m LEFT JOIN user_profiles u ON u.id = m.uid
"""


def attack_ip_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address and minute: failures and distinct failing users."""
    fails = _logins(spark, data_dir).where(_is_fail() & F.col("ip").isNotNull())
    per = fails.groupBy("ip", bucket_start("ts", 60).alias("minute")).agg(
        F.count(F.lit(1)).alias("n_failures"), F.count_distinct("uid").alias("n_users"))
    return per.select("ip", F.timestamp_seconds("minute").alias("minute_start"), "n_failures", "n_users")


ATTACK_IP_MINUTES_SQL = """
SELECT ip, make_timestamp((ts - ts % 60) * 1000000) AS minute_start, count(*) AS n_failures,
       count(DISTINCT uid) AS n_users
FROM login_events WHERE status = 'fail' AND ip IS NOT NULL GROUP BY ip, ts - ts % 60
"""


def distinct_ips_per_user_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and hour: events with an address, and the number of distinct addresses."""
    df = _logins(spark, data_dir).where(F.col("ip").isNotNull())
    per_ip = df.groupBy("uid", bucket_start("ts", 3600).alias("hour"), "ip").agg(F.count(F.lit(1)).alias("n"))
    per_hour = per_ip.groupBy("uid", "hour").agg(F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("est_ips"))
    return per_hour.select("uid", F.timestamp_seconds("hour").alias("hour_start"), "n_events", "est_ips")


DISTINCT_IPS_PER_USER_HOUR_SQL = """
SELECT uid, make_timestamp((ts - ts % 3600) * 1000000) AS hour_start, count(*) AS n_events,
       count(DISTINCT ip) AS est_ips
FROM login_events WHERE ip IS NOT NULL GROUP BY uid, ts - ts % 3600
"""


def shared_ip_user_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users linked by failing from the same address, as connected components."""
    fails = _logins(spark, data_dir).where(_is_fail() & F.col("ip").isNotNull()).select("uid", "ip")
    return graph.connected_components(fails, "uid", "ip")


def burst_ip_rotation(spark: SparkSession, data_dir: str, within_s: int = 5, min_ips: int = 2) -> DataFrame:
    """Bursts of failures that use at least ``min_ips`` addresses, a sign of credential stuffing.

    In a burst each failure comes less than ``within_s`` after the one before;
    the burst as a whole may last longer.
    """
    fails = _logins(spark, data_dir).where(_is_fail()).select("uid", "ip", "ts", "login_id")
    bursts = windows.session_ids(fails, ["uid"], "ts", within_s - 1, ["ts", "login_id"], out="start_ts")
    per = bursts.groupBy("uid", "start_ts").agg(
        F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_failures"), F.count_distinct("ip").alias("n_ips"))
    return per.where(F.col("n_ips") >= F.lit(min_ips))


BURST_IP_ROTATION_SQL = """
WITH f AS (SELECT * FROM login_events WHERE status = 'fail'),
m AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY uid ORDER BY ts, login_id) < 5 THEN 0 ELSE 1 END AS st FROM f),
b AS (SELECT *, sum(st) OVER (PARTITION BY uid ORDER BY ts, login_id ROWS UNBOUNDED PRECEDING) AS burst FROM m)
SELECT uid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_failures, count(DISTINCT ip) AS n_ips
FROM b GROUP BY uid, burst HAVING count(DISTINCT ip) >= 2
"""
