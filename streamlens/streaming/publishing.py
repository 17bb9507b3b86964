"""Publishing a stream's messages to a topic, each one once.

A micro-batch that was interrupted runs again after a restart, and a topic
cannot take part in Spark's commit.  So every batch leaves two entries in a log
beside the checkpoint: one before it sends and one when all is sent.  A batch
with both is not sent again.  A batch with only the first may have sent some of
its messages; the topic is asked which ones arrived since then, and only the
others are sent.
"""

from __future__ import annotations

import time
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from streamlens.operators.alarms import alarm_messages
from streamlens.streaming import live

#: How far the clocks of the topic and of this process may lie apart.
CLOCK_SLACK_MS = 60_000


class MessageTopic(Protocol):
    """Where messages go; ``streamlens.sources.kafka.Topic`` is one."""

    def send(self, messages: DataFrame) -> None:
        """Publish ``id, key, value``."""

    def ids_since(self, spark: SparkSession, ms: int) -> DataFrame:
        """``id`` of the messages taken since ``ms``, in milliseconds since 1970."""


def _noted(spark: SparkSession, path: str) -> int | None:
    """The time noted under ``path``, or ``None`` if nothing was noted completely."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return None
    return spark.read.schema("ms BIGINT").parquet(path).first()["ms"]


def _note(spark: SparkSession, path: str) -> None:
    now = spark.range(1).select(F.lit(int(time.time() * 1000)).cast("bigint").alias("ms"))
    now.coalesce(1).write.mode("overwrite").parquet(path)


def publish_once(messages: DataFrame, topic: MessageTopic, log: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Send a stream of ``id, key, value`` to ``topic``; no restart sends an id twice or leaves one out.

    ``log`` is a shared folder that belongs to this stream alone, like its ``checkpoint``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        begun, done = (f"{log}/{step}/{batch_id}" for step in ("begun", "done"))
        if _noted(spark, done) is not None:
            return
        since = _noted(spark, begun)
        if since is None:
            _note(spark, begun)
        else:
            batch = batch.join(topic.ids_since(spark, since - CLOCK_SLACK_MS), "id", "left_anti")
        topic.send(batch)
        _note(spark, done)

    writer = messages.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return live.start(writer, available_now)


def publish_jump_alarms(readings: DataFrame, topic: MessageTopic, log: str, checkpoint: str, threshold: float = 10.0,
                        delay: str = live.LATEST_DELIVERY, available_now: bool = True) -> StreamingQuery:
    """Publish every temperature jump of a stream of readings to an alarm topic, keyed by sensor."""
    found = alarm_messages(live.jump_alarms(readings, threshold, delay)).withColumnRenamed("seq", "id")
    return publish_once(found, topic, log, checkpoint, available_now)
