"""Session settings the operators rely on.

The operators assume UTC for every timestamp they build from epoch seconds,
adaptive query execution for skewed keys, and a shared checkpoint folder for
cutting long lineages and for streaming state.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "streamlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the operators.

    On a cluster, pass ``master=None`` and let the launcher decide.  Local
    tests pass ``local[N]`` and a small ``shuffle_partitions``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in _DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any.

    Jobs that cut lineage or keep streaming state read this setting; they do
    not invent a machine-local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; jobs that keep state or cut lineage need one.

    A session that runs in this process alone makes its own where none is set.
    """
    folder = checkpoint_dir(spark)
    if not folder and re.match(r"local(\[|$)", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="streamlens-"))
        folder = checkpoint_dir(spark)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return folder


# Folder of every table that this process materialized, by the DataFrame reading it.
_MATERIALIZED: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new path in the shared checkpoint folder, removed when the application ends."""
    path = f"{require_checkpoint_dir(spark).rstrip('/')}/streamlens-{label}-{uuid.uuid4().hex}"
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(hpath)
    return path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()`` but computes the data once
    (a reliable RDD checkpoint computes it a second time to write it) and
    keeps it columnar.  A lost executor then re-reads the table instead of
    recomputing everything before it.  ``discard`` frees the table early;
    otherwise it goes when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` made, once nothing reads them any more."""
    for table in tables:
        path = _MATERIALIZED.pop(table)
        hpath = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        hpath.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
