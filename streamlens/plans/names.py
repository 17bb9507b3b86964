"""Jobs over the two name streams: ``class_assignments`` (name, class, ts) and
``age_reports`` (name, age, ts).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators import joins
from streamlens.sources.tables import read_table


def class_age_window_join(spark: SparkSession, data_dir: str, size_s: int = 5) -> DataFrame:
    """Every (class, age) pair of one name within the same 5 s tumbling window."""
    classes = read_table(spark, data_dir, "class_assignments", ["name", "class", "ts"])
    ages = read_table(spark, data_dir, "age_reports", ["name", "age", "ts"])
    return joins.window_join(classes, ages, "name", "ts", size_s, ["class"], ["age"])


CLASS_AGE_WINDOW_JOIN_SQL = """
SELECT c.name, c.class, a.age, make_timestamp((c.ts - c.ts % 5) * 1000000) AS window_start
FROM class_assignments c JOIN age_reports a ON a.name = c.name AND a.ts - a.ts % 5 = c.ts - c.ts % 5
"""


def co_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two typed streams mapped to one text stream: classes upper-cased, ages as ``String<n>``."""
    classes = read_table(spark, data_dir, "class_assignments", ["class"]).select(
        F.upper("class").alias("value"), F.lit("class").alias("side"))
    ages = read_table(spark, data_dir, "age_reports", ["age"]).select(
        F.concat(F.lit("String"), F.col("age").cast("string")).alias("value"), F.lit("age").alias("side"))
    return classes.unionByName(ages)


CO_MAP_SQL = """
SELECT upper(class) AS value, 'class' AS side FROM class_assignments
UNION ALL
SELECT 'String' || age::VARCHAR AS value, 'age' AS side FROM age_reports
"""
