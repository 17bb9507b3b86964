"""Text and CSV folders, bounded or growing.

* ``read_lines`` gives one string row per line of the files in a folder; on
  a stream, new files are picked up as they appear (``maxFilesPerTrigger``
  bounds each micro-batch).
* ``create_csv_table`` declares a typed, named table over a CSV folder with
  SQL DDL, and ``insert_into`` appends a query result to such a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """One ``value`` row per line of the text files under ``path``."""
    if not streaming:
        return spark.read.text(path)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def create_csv_table(spark: SparkSession, name: str, schema_ddl: str, path: str, sep: str = ",") -> None:
    """Declare table ``name`` with ``schema_ddl`` over the CSV folder ``path``.

    Fields are read as they were written: spaces, quotes and backslashes survive.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING csv OPTIONS (sep '{sep}', header 'false', escape '\"', "
              f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false') "
              f"LOCATION '{path}'")


def insert_into(spark: SparkSession, target: str, query: str) -> None:
    """Append the result of SQL ``query`` to table ``target``."""
    spark.sql(f"INSERT INTO {target} {query}")
