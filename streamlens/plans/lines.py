"""Jobs over the raw sensor feed ``reading_lines`` (``line_no``, ``line``).

Lines parse by field position (see ``streamlens.functions.lines``); bad lines
are kept aside with their line number rather than failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.lines import parse_lines
from streamlens.functions.timewin import bucket_start
from streamlens.operators import lateness, readings, routing, windows
from streamlens.session import scratch_path
from streamlens.sources import files, kafka
from streamlens.sources.tables import read_table

# The parse rule in SQL, shared by the reference queries below: fields after
# dropping trailing empty ones, and the checks in order.
_PARSED_CTE = r"""
p AS (SELECT line_no, line,
             CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
      FROM reading_lines),
q AS (SELECT line_no, line, f, f[1] AS f0,
             CASE WHEN len(f) < 3 THEN 'too_few_fields' WHEN f[1] = '' THEN 'empty_id'
                  WHEN NOT regexp_full_match(f[2], '-?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'bad_ts'
                  WHEN NOT regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?(e[+-]?[0-9]+)?') THEN 'bad_temp'
                  ELSE 'ok' END AS reason
      FROM p),
g AS (SELECT line_no, line, reason, f0,
             CASE WHEN reason = 'ok' THEN f[1] END AS id,
             CASE WHEN reason = 'ok' THEN CAST(f[2] AS BIGINT) END AS ts,
             CASE WHEN reason = 'ok' THEN CAST(f[3] AS DOUBLE) END AS temp
      FROM q)
"""


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_table(spark, data_dir, "reading_lines", ["line_no", "line"]))


def parse_sensor_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line: ``line_no, valid, id, ts, temp`` (typed fields null when invalid)."""
    return _parsed(spark, data_dir).select("line_no", "valid", "id", "ts", "temp")


PARSE_SENSOR_LINES_SQL = "WITH " + _PARSED_CTE + "SELECT line_no, reason = 'ok' AS valid, id, ts, temp FROM g"


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reject output: bad lines with their number, raw text and reason."""
    parsed = routing.route(_parsed(spark, data_dir), ~F.col("valid"), "reject")
    return routing.route_output(parsed, "reject").select("line_no", "line", "reason")


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct sensor ids per parse outcome."""
    parsed = _parsed(spark, data_dir)
    nonempty_id = F.when(F.col("field0") != F.lit(""), F.col("field0"))
    return parsed.groupBy("reason").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct(nonempty_id).alias("n_ids"))


QUARANTINE_REPORT_SQL = ("WITH " + _PARSED_CTE +
                         "SELECT reason, count(*) AS n_lines, count(DISTINCT CASE WHEN f0 <> '' THEN f0 END) AS n_ids "
                         "FROM g GROUP BY reason")


def ingested_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed table's content: good lines with their event hour."""
    good = _parsed(spark, data_dir).where(F.col("valid"))
    return good.select("line_no", "id", "ts", "temp", F.timestamp_seconds(bucket_start("ts", 3600)).alias("hour_start"))


INGESTED_LINES_SQL = ("WITH " + _PARSED_CTE +
                      "SELECT line_no, id, ts, temp, make_timestamp((ts - ts % 3600) * 1000000) AS hour_start "
                      "FROM g WHERE reason = 'ok'")


def hot_lines_csv_table(spark: SparkSession, data_dir: str, threshold: float = 38.0) -> DataFrame:
    """Readings hotter than ``threshold``, inserted from one CSV table into another: ``id, ts, temp``.

    The good lines lie in a CSV folder that the table ``line_readings`` is
    declared over; the query's result is appended to the table ``hot_readings``.
    """
    folder = scratch_path(spark, "csv-tables")
    schema = "id STRING, ts BIGINT, temp DOUBLE"
    for name in ("line_readings", "hot_readings"):
        files.create_csv_table(spark, name, schema, f"{folder}/{name}")
    _parsed(spark, data_dir).where(F.col("valid")).select("id", "ts", "temp").write.insertInto("line_readings")
    files.insert_into(spark, "hot_readings", f"SELECT id, ts, temp FROM line_readings WHERE temp > {float(threshold)!r}D")
    return spark.table("hot_readings")


HOT_LINES_CSV_TABLE_SQL = "WITH " + _PARSED_CTE + "SELECT id, ts, temp FROM g WHERE reason = 'ok' AND temp > 38.0"


def kafka_csv_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines as topic messages (offset = line number) decoded into ``offset, id, ts, temp``."""
    topic = read_table(spark, data_dir, "reading_lines", ["line_no", "line"]).select(
        F.col("line_no").alias("offset"), F.col("line").cast("binary").alias("value"))
    return kafka.decode_csv_values(topic)


KAFKA_CSV_MESSAGES_SQL = ("WITH " + _PARSED_CTE +
                          "SELECT line_no AS offset, id, ts, temp FROM g WHERE reason = 'ok'")


def union_all_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings and parsed lines as one reading stream, duplicates kept."""
    typed = read_table(spark, data_dir, "train_readings", ["id", "ts", "temp"]).withColumn("source", F.lit("typed"))
    parsed = _parsed(spark, data_dir).where(F.col("valid")).select("id", "ts", "temp").withColumn(
        "source", F.lit("lines"))
    return typed.unionByName(parsed)


UNION_ALL_READINGS_SQL = ("WITH " + _PARSED_CTE +
                          "SELECT id, ts, temp, 'typed' AS source FROM train_readings UNION ALL "
                          "SELECT id, ts, temp, 'lines' AS source FROM g WHERE reason = 'ok'")


def lines_tumbling_max(spark: SparkSession, data_dir: str, delay_s: int = 2, size_s: int = 5) -> DataFrame:
    """Hottest good line per sensor and 5 s window under a 2 s bounded-disorder watermark."""
    good = _parsed(spark, data_dir).where(F.col("valid")).select("line_no", "id", "ts", "temp")
    marked = lateness.classify(good, "line_no", "ts", size_s, delay_s, 0)
    kept = marked.where((F.col("status") == lateness.ON_TIME) & readings.has_temp("temp"))
    grouped = kept.groupBy("id", "window_end").agg(
        windows.top_row("temp", "line_no", ["ts", "temp", "line_no"]).alias("top"))
    return grouped.select(
        "id", F.timestamp_seconds(F.col("window_end") - F.lit(size_s)).alias("window_start"),
        F.timestamp_seconds("window_end").alias("window_end"),
        F.col("top.ts").alias("ts"), F.col("top.temp").alias("temp"), F.col("top.line_no").alias("line_no"))


LINES_TUMBLING_MAX_SQL = ("WITH " + _PARSED_CTE + """,
w AS (SELECT *, max(ts) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2 AS wm,
             ts - ts % 5 + 5 AS e FROM g WHERE reason = 'ok'),
k AS (SELECT *, row_number() OVER (PARTITION BY id, e ORDER BY temp DESC, line_no) AS rn FROM w
      WHERE NOT isnan(temp) AND (wm IS NULL OR e > wm))
SELECT id, make_timestamp((e - 5) * 1000000) AS window_start, make_timestamp(e * 1000000) AS window_end,
       ts, temp, line_no FROM k WHERE rn = 1
""")


REJECTED_LINES_SQL = "WITH " + _PARSED_CTE + "SELECT line_no, line, reason FROM g WHERE reason <> 'ok'"
