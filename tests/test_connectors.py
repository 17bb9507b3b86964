"""Sources and sinks: embedded Derby over JDBC, file streams with restarts,
Kafka-shaped frames and CSV tables."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from streamlens.operators import routing
from streamlens.sources import files, kafka, tables

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def derby_url(tmp_path, name="db"):
    return f"jdbc:derby:{tmp_path / name};create=true"


def test_replaced_partitions_leave_other_hours(spark, tmp_path):
    path = str(tmp_path / "hours")
    tables.replace_partitions(spark.createDataFrame([(1, 0), (2, 1)], "n INT, hour INT"), path, "hour")
    for _ in range(2):
        tables.replace_partitions(spark.createDataFrame([(3, 1)], "n INT, hour INT"), path, "hour")
    assert sorted(r["n"] for r in spark.read.parquet(path).collect()) == [1, 3]


def test_kafka_frames(spark):
    # Made-up messages for the test.
    msgs = spark.createDataFrame(
        [("t", 0, 1, bytearray(b"7"), bytearray(b" lead")), ("t", 0, 2, None, bytearray(b"   ")),
         ("t", 1, 1, None, None), ("t", 1, 2, bytearray(b"8"), bytearray(b"one two"))],
        "topic STRING, partition INT, offset BIGINT, key BINARY, value BINARY")
    tokens = sorted((r["partition"], r["offset"], r["token"]) for r in kafka.first_token_messages(msgs).collect())
    assert tokens == [(0, 1, ""), (1, 2, "one")]
    text = kafka.as_text(msgs.withColumn("timestamp", F.current_timestamp()))
    assert sorted(r["key_text"] or "" for r in text.collect()) == ["", "", "7", "8"]


def test_csv_table_insert(spark, tmp_path):
    src, dst = str(tmp_path / "src"), str(tmp_path / "dst")
    os.makedirs(src)
    with open(os.path.join(src, "part.csv"), "w") as fh:
        fh.write("a,1,38.5\nb,2,30.0\n")
    os.makedirs(dst)
    files.create_csv_table(spark, "readings_src", "id STRING, ts BIGINT, temp DOUBLE", src)
    files.create_csv_table(spark, "readings_hot", "id STRING, ts BIGINT, temp DOUBLE", dst)
    files.insert_into(spark, "readings_hot", "SELECT id, ts, temp FROM readings_src WHERE temp > 38.0")
    assert [(r["id"], r["temp"]) for r in spark.table("readings_hot").collect()] == [("a", 38.5)]


def test_read_lines_and_write_routes(spark, tmp_path):
    src = tmp_path / "text"
    src.mkdir()
    (src / "part.txt").write_text("a b\n\nc\n")
    lines = files.read_lines(spark, str(src))
    assert sorted(r["value"] for r in lines.collect()) == ["", "a b", "c"]
    routed = routing.route(lines, F.col("value") == "c", "side")
    routing.write_routes(routed, str(tmp_path / "routes"))
    side = spark.read.parquet(str(tmp_path / "routes" / "route=side")).collect()
    main = spark.read.parquet(str(tmp_path / "routes" / "route=main")).collect()
    assert [r["value"] for r in side] == ["c"] and len(main) == 2


def test_keyed_json_and_csv_value_decoding(spark):
    # Made-up rows and messages for the test.
    rows = spark.createDataFrame([(7, "view", 3)], "user_id BIGINT, behavior STRING, url BIGINT")
    msg = kafka.keyed_json(rows, ["user_id"]).collect()[0]
    assert msg["key"] == '{"user_id":7}'
    assert msg["value"] == '{"user_id":7,"behavior":"view","url":3}'
    gone = kafka.keyed_json(rows, ["user_id"], deleted=F.col("behavior") == "view").first()
    assert (gone["key"], gone["value"]) == ('{"user_id":7}', None)
    values = spark.createDataFrame([(1, bytearray(b"s,10,1.5")), (2, bytearray(b"bad")), (3, None)],
                                   "offset BIGINT, value BINARY")
    decoded = [(r["offset"], r["id"], r["ts"], r["temp"]) for r in kafka.decode_csv_values(values).collect()]
    assert decoded == [(1, "s", 10, 1.5)]
    assert kafka.skipped_count(values) == 2
