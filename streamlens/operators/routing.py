"""Routing rows to named outputs and placing rows in partitions.

A side output is a ``route`` column: each row gets exactly one route, and a
predicate that is null or false sends the row to the main route so that no
row is lost from both.  Writers then filter per route or write once with
``partitionBy(route)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, predicate: Column, side: str, main: str = "main",
          out: str = "route") -> DataFrame:
    """Tag rows where ``predicate`` is true with ``side``, all others ``main``."""
    return df.withColumn(out, F.when(F.coalesce(predicate, F.lit(False)), F.lit(side)).otherwise(F.lit(main)))


def route_output(df: DataFrame, name: str, route_col: str = "route") -> DataFrame:
    """The rows of one route, without the route column."""
    return df.where(F.col(route_col) == F.lit(name)).drop(route_col)


def write_routes(df: DataFrame, path: str, route_col: str = "route", fmt: str = "parquet",
                 mode: str = "append") -> None:
    """Write every route to its own folder ``<path>/<route_col>=<name>``."""
    df.write.mode(mode).format(fmt).partitionBy(route_col).save(path)


def place_by_rule(df: DataFrame, partition_of: Column, num_partitions: int,
                  out: str | None = "partition") -> DataFrame:
    """Move each row to the partition number ``partition_of`` gives it.

    Unlike ``repartition(n, col)``, which hashes the value, the rule's result
    is the partition number itself.  With ``out`` set, the number of the
    partition that physically holds each row is added, as a check.
    """
    placed = df.repartitionById(num_partitions, partition_of)
    if out:
        placed = placed.withColumn(out, F.spark_partition_id())
    return placed
