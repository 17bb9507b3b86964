"""Reading the named Parquet tables a job works on.

A data folder holds one ``<name>.parquet`` per table.  Readers select only
the columns a job needs so that the scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

BATCH_BYTES = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir``, optionally projecting columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def replace_partitions(df: DataFrame, path: str, column: str) -> None:
    """Write ``df`` to a table partitioned by ``column``, replacing only the partitions it has rows for.

    A job that works in whole hours can run again without losing or repeating rows.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` as a stream: its file in ``data_dir`` and any that later match it.

    The folder is watched with a file-name filter, so sibling tables are not
    read; the schema is taken from the table itself, never inferred per batch.
    A micro-batch takes about ``BATCH_BYTES`` of files, so the rows of one key in
    a batch stay bounded however large the table is.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    if _is_directory(spark, path):
        stream = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)
    else:
        stream = (spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES).option("pathGlobFilter", f"{name}.parquet")
                  .parquet(data_dir))
    if columns:
        stream = stream.select(*columns)
    return stream


def _is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on whatever file system it lives."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()
