"""Line endings and trailing text count as content; far-off times do not widen chunks.

The odd lines and values are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from streamlens.functions.lines import parse_lines
from streamlens.functions.text import split_keep_leading
from streamlens.operators.sequence import chunked
from streamlens.operators.udtf import lateral_apply, register_split_words
from streamlens.sources.kafka import first_token_messages

ENDINGS = ["\r", "\n", " "]


@pytest.mark.parametrize("end", ENDINGS)
def test_line_endings_are_not_trimmed(spark, end):
    lines = spark.createDataFrame([(f"a,1,2.5{end}",), (f"a,1{end},2.5",), ("a,1,2.5",)], "line string")
    assert [r.reason for r in parse_lines(lines).collect()] == ["bad_temp", "bad_ts", "ok"]


@pytest.mark.parametrize("end", ENDINGS)
def test_separators_before_a_line_ending_are_kept(spark, end):
    lines = spark.createDataFrame([(f"a  {end}",)], "line string")
    assert lines.select(split_keep_leading("line", " ").alias("t")).first().t == ["a", "", end]
    register_split_words(spark)
    assert [r.word for r in lateral_apply(lines, "split_words", "line", " ").orderBy("pos").collect()] == ["a", "", end]
    messages = spark.createDataFrame([(0, 1, f"  {end}".encode()), (0, 2, b"  ")], "partition int, offset long, value binary")
    assert [r.offset for r in first_token_messages(messages).collect()] == [1]


def test_a_far_off_time_leaves_the_hot_key_split(spark):
    rows = spark.range(4000).select(F.lit("hot").alias("k"), (1_750_000_000 + F.col("id")).alias("ts"))
    rows = rows.unionByName(spark.createDataFrame([("hot", 0), ("other", 0)], "k string, ts long"))
    split, chunk = chunked(rows, ["k"], "ts", target_rows=500)
    assert split.groupBy("k", chunk).count().agg(F.max("count")).first()[0] <= 1024
