"""Kafka topics as DataFrames.

Spark's Kafka source yields ``topic, partition, offset, timestamp, key,
value`` (key and value binary); its sink takes ``key`` and ``value`` (and
optionally ``topic``).  The transformations here work on any frame with those
columns, so they run the same on a live subscription, on a recorded copy of a
topic and in tests.  The connector itself needs the ``spark-sql-kafka``
package on the cluster's classpath.

Spark's Kafka sink is at-least-once: a restarted micro-batch may publish
again.  ``streamlens.streaming.publishing`` publishes every message once, by
asking a ``Topic`` what an interrupted batch had already sent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.lines import parse_lines
from streamlens.functions.text import first_token

POSITION = ["topic", "partition", "offset"]


def subscribe(spark: SparkSession, brokers: str, topic: str, group_id: str | None = None,
              starting_offsets: str = "earliest", streaming: bool = True, **options: str) -> DataFrame:
    """Read ``topic``; a group without committed offsets starts at ``starting_offsets``."""
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets))
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def publish(df: DataFrame, brokers: str, topic: str, checkpoint: str | None = None, **options: str):
    """Write ``key``/``value`` columns to ``topic``; a stream needs a checkpoint folder."""
    if df.isStreaming:
        writer = (df.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
                  .option("topic", topic).option("checkpointLocation", checkpoint))
        for key, value in options.items():
            writer = writer.option(key, value)
        return writer.start()
    writer = df.write.format("kafka").option("kafka.bootstrap.servers", brokers).option("topic", topic)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save()
    return None


@dataclass(frozen=True)
class Topic:
    """A topic whose messages carry their id in a header, so that it can tell which ones it holds."""

    brokers: str
    name: str

    def send(self, messages: DataFrame) -> None:
        """Publish ``id, key, value``."""
        header = F.struct(F.lit("id").alias("key"), F.col("id").cast("string").cast("binary").alias("value"))
        publish(messages.select("key", "value", F.array(header).alias("headers")), self.brokers, self.name, includeHeaders="true")

    def ids_since(self, spark: SparkSession, ms: int) -> DataFrame:
        """``id`` of the messages that the topic took from this time on."""
        held = subscribe(spark, self.brokers, self.name, streaming=False, includeHeaders="true", startingTimestamp=str(ms),
                         startingOffsetsByTimestampStrategy="latest")
        return held.select(F.filter("headers", lambda h: h["key"] == "id")[0]["value"].cast("string").cast("bigint").alias("id"))


def as_text(messages: DataFrame) -> DataFrame:
    """Messages with key and value decoded as UTF-8 text; nulls stay null."""
    return messages.select(
        "topic", "partition", "offset", "timestamp",
        F.col("key").cast("string").alias("key_text"), F.col("value").cast("string").alias("value_text"))


def lines_to_messages(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One message per line: null key, the line verbatim as value."""
    return lines.select(F.lit(None).cast("binary").alias("key"), F.col(line_col).cast("binary").alias("value"))


def first_token_messages(messages: DataFrame) -> DataFrame:
    """``partition, offset, token``: the value's text before its first space.

    Null values and values made only of spaces give no row; a value that starts
    with a space gives the empty token.
    """
    text = F.col("value").cast("string")
    kept = messages.where(F.col("value").isNotNull() & ~text.rlike(r"^ +\z"))
    return kept.select("partition", "offset", first_token(text, " ").alias("token"))


def dedupe_by_position(messages: DataFrame) -> DataFrame:
    """Each message once by ``(topic, partition, offset)``; producer retries stay distinct."""
    return messages.dropDuplicates(POSITION)


def keyed_json(df: DataFrame, key_cols: list[str], value_cols: list[str] | None = None,
               deleted: Column | None = None) -> DataFrame:
    """Key and value as JSON objects, ready for an upsert (log-compacted) topic.

    Rows where ``deleted`` is true get a null value, which deletes their key.
    """
    value = F.to_json(F.struct(*(value_cols or df.columns)))
    if deleted is not None:
        value = F.when(~F.coalesce(deleted, F.lit(False)), value)
    return df.select(F.to_json(F.struct(*key_cols)).alias("key"), value.alias("value"))


def decode_csv_values(messages: DataFrame) -> DataFrame:
    """CSV readings from message values: ``offset, id, ts, temp`` for values that decode.

    Values that do not decode are skipped; ``skipped_count`` counts them.
    """
    parsed = parse_lines(messages.select("offset", F.col("value").cast("string").alias("line")))
    return parsed.where(F.col("valid")).select("offset", "id", "ts", "temp")


def skipped_count(messages: DataFrame) -> int:
    """How many values fail to decode as CSV readings."""
    parsed = parse_lines(messages.select("offset", F.col("value").cast("string").alias("line")))
    return parsed.where(~F.col("valid")).count()
