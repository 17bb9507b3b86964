"""Jobs over order life-cycle events (``order_events``: order_id, behavior, ts, event_seq).

Rows equal in ``event_seq`` are one event.  Only ``create`` and ``pay``
count, compared exactly.  Per order, events are ordered by ``(ts,
event_seq)``; each create is matched with the first pay after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.numeric import rounded_mean
from streamlens.functions.timewin import bucket_start
from streamlens.operators import patterns, readings, routing
from streamlens.operators import sequence as seq_ops
from streamlens.sources.tables import read_table

PAY_WITHIN_S = 900


def _matches(spark: SparkSession, data_dir: str, within_s: int = PAY_WITHIN_S) -> DataFrame:
    events = readings.once_per_delivery(
        read_table(spark, data_dir, "order_events", ["order_id", "behavior", "ts", "event_seq"]))
    return patterns.followed_by(events, "order_id", "ts", "event_seq", F.col("behavior") == F.lit("create"),
                                F.col("behavior") == F.lit("pay"), within_s)


def order_timeouts(spark: SparkSession, data_dir: str, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """Each create with ``normal`` (paid in time) or ``time out``, and the matching pay."""
    m = _matches(spark, data_dir, within_s)
    return m.select(
        "order_id", F.col("start_event_seq").alias("create_seq"), F.lit("create").alias("behavior"),
        F.when(F.col("matched"), F.lit("normal")).otherwise(F.lit("time out")).alias("info"),
        F.col("end_event_seq").alias("pay_seq"))


def timeout_side_output(spark: SparkSession, data_dir: str, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """The side output: creates that timed out."""
    routed = routing.route(order_timeouts(spark, data_dir, within_s), F.col("info") == "time out", "timeout")
    return routing.route_output(routed, "timeout")


ORDER_TIMEOUTS_SQL = """
WITH e AS (SELECT DISTINCT order_id, behavior, ts, event_seq FROM order_events WHERE behavior IN ('create', 'pay')),
c AS (SELECT * FROM e WHERE behavior = 'create'),
m AS (SELECT c.order_id, c.event_seq AS create_seq, c.ts AS cts,
             (SELECT p.event_seq FROM e p WHERE p.order_id = c.order_id AND p.behavior = 'pay'
                AND (p.ts > c.ts OR (p.ts = c.ts AND p.event_seq > c.event_seq))
              ORDER BY p.ts, p.event_seq LIMIT 1) AS pseq
      FROM c),
j AS (SELECT m.*, p.ts AS pts FROM m LEFT JOIN e p ON p.event_seq = m.pseq)
SELECT order_id, create_seq, 'create' AS behavior,
       CASE WHEN pts - cts < 900 THEN 'normal' ELSE 'time out' END AS info,
       CASE WHEN pts - cts < 900 THEN pseq END AS pay_seq
FROM j
"""


def route_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order event routed by order id parity: even to ``main``, odd to ``odd``."""
    df = read_table(spark, data_dir, "order_events", ["order_id", "event_seq"])
    return routing.route(df, F.col("order_id") % 2 != 0, "odd")


ROUTE_PARITY_SQL = """
SELECT order_id, event_seq, CASE WHEN order_id % 2 = 0 THEN 'main' ELSE 'odd' END AS route FROM order_events
"""


def order_funnel(spark: SparkSession, data_dir: str, size_s: int = 600, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """Per 10-minute window of creation: creates, paid in time, timed out, mean payment delay."""
    m = _matches(spark, data_dir, within_s)
    delay = F.when(F.col("matched"), F.col("end_ts") - F.col("start_ts"))
    per = m.groupBy(bucket_start("start_ts", size_s).alias("w")).agg(
        F.count(F.lit(1)).alias("n_creates"), F.count(F.when(F.col("matched"), 1)).alias("n_paid"),
        F.count(F.when(~F.col("matched"), 1)).alias("n_timed_out"), rounded_mean(delay, 4).alias("avg_delay_s"))
    return per.select(F.timestamp_seconds("w").alias("window_start"), "n_creates", "n_paid", "n_timed_out",
                      "avg_delay_s")


ORDER_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT order_id, behavior, ts, event_seq FROM order_events WHERE behavior IN ('create', 'pay')),
n AS (SELECT *, min(CASE WHEN behavior = 'pay' THEN ts END) OVER (PARTITION BY order_id ORDER BY ts, event_seq
             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS npay FROM e),
c AS (SELECT ts, npay - ts AS d FROM n WHERE behavior = 'create')
SELECT make_timestamp((ts - ts % 600) * 1000000) AS window_start, count(*) AS n_creates,
       count(*) FILTER (WHERE d < 900) AS n_paid, count(*) FILTER (WHERE d IS NULL OR d >= 900) AS n_timed_out,
       round(avg(d) FILTER (WHERE d < 900), 4) AS avg_delay_s
FROM c GROUP BY ts - ts % 600
"""


TIMEOUT_SIDE_OUTPUT_SQL = "SELECT * FROM (" + ORDER_TIMEOUTS_SQL + ") t WHERE info = 'time out'"


def order_exceptions(spark: SparkSession, data_dir: str, within_s: int = PAY_WITHIN_S) -> DataFrame:
    """Order events that need correction, with the first problem that applies.

    A payment can lack a creation, repeat an earlier payment or come
    ``within_s`` or more after the latest creation; a creation can be repeated.
    A creation in the payment's own second counts as before it.
    """
    events = readings.once_per_delivery(
        read_table(spark, data_dir, "order_events", ["order_id", "behavior", "ts", "event_seq"]).where(
            F.col("behavior").isin("create", "pay")))
    is_pay = F.col("behavior") == F.lit("pay")
    rows, chunk = seq_ops.chunked(events.withColumn("is_pay", is_pay), ["order_id"], "ts")
    order = ["ts", "is_pay", "event_seq"]
    for behavior, out in (("create", "created_ts"), ("pay", "paid_ts")):
        rows = seq_ops.last_nonnull(rows, ["order_id"], order, chunk,
                                    F.when(F.col("behavior") == F.lit(behavior), F.col("ts")), out, inclusive=False)
    problem = (
        F.when(~F.col("is_pay"), F.when(F.col("created_ts").isNotNull(), F.lit("repeated_create")))
        .when(F.col("created_ts").isNull(), F.lit("no_create"))
        .when(F.col("paid_ts").isNotNull(), F.lit("repeated_pay"))
        .when(F.col("ts") - F.col("created_ts") >= F.lit(within_s), F.lit("late_pay")))
    return rows.withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        "event_seq", "order_id", "behavior", "ts", "problem")


ORDER_EXCEPTIONS_SQL = """
WITH e AS (SELECT DISTINCT order_id, behavior, ts, event_seq FROM order_events WHERE behavior IN ('create', 'pay')),
p AS (SELECT e.*,
             (SELECT max(c.ts) FROM e c WHERE c.order_id = e.order_id AND c.behavior = 'create' AND c.ts <= e.ts) AS cts,
             row_number() OVER (PARTITION BY order_id, behavior ORDER BY ts, event_seq) AS nth FROM e),
x AS (SELECT event_seq, order_id, behavior, ts,
             CASE WHEN behavior = 'create' THEN CASE WHEN nth > 1 THEN 'repeated_create' END
                  WHEN cts IS NULL THEN 'no_create' WHEN nth > 1 THEN 'repeated_pay'
                  WHEN ts - cts >= 900 THEN 'late_pay' END AS problem FROM p)
SELECT * FROM x WHERE problem IS NOT NULL
"""
