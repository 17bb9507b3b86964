"""streamlens: event-stream analytics as Spark DataFrame operators.

Every operator is a plain function from DataFrames (and column names,
predicates and durations) to a DataFrame.  The same operators serve bounded
tables and, where Spark allows, Structured Streaming queries.

Sub-packages:

* ``functions``  column expressions: tokenising, line parsing, JSON decoding,
  epoch-aligned windows.
* ``sources``    readers and writers: Parquet tables, text and CSV folders,
  Kafka-shaped frames, JDBC tables.
* ``operators``  the analytics: routing, windows, lateness, keyed sequences,
  patterns, joins, word statistics, sketches, upserts and graph grouping.
* ``plans``      named jobs that read a folder of tables and return a result.
* ``streaming``  the live forms of the jobs, with checkpoints and restarts.
"""

from streamlens.session import build_session, checkpoint_dir

__all__ = ["build_session", "checkpoint_dir"]
