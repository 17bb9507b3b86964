"""Jobs over worker upserts (``worker_changes``: change_id, name, age, received_at).

Changes apply in ``change_id`` order to a table keyed by ``name``, compared
exactly (a trailing space or other case is another worker).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.operators import upsert
from streamlens.sources.tables import read_table


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "worker_changes", ["change_id", "name", "age"])


def worker_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worker table after all changes: ``name, age``."""
    return upsert.latest_values(_changes(spark, data_dir), "name", ["change_id"], ["age"]).select("name", "age")


WORKER_TABLE_SQL = """
SELECT name, age FROM worker_changes QUALIFY row_number() OVER (PARTITION BY name ORDER BY change_id DESC) = 1
"""


def worker_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each change did: insert, update or unchanged, with the previous age."""
    return upsert.upsert_changelog(_changes(spark, data_dir), "name", "change_id", "age")


WORKER_CHANGELOG_SQL = """
WITH p AS (SELECT change_id, name, age,
                  lag(age) OVER (PARTITION BY name ORDER BY change_id) AS old_age,
                  lag(change_id) OVER (PARTITION BY name ORDER BY change_id) AS prev_id
           FROM worker_changes)
SELECT change_id, name,
       CASE WHEN prev_id IS NULL THEN 'insert' WHEN old_age IS NOT DISTINCT FROM age THEN 'unchanged'
            ELSE 'update' END AS kind,
       old_age, age AS new_age
FROM p
"""
