"""Table functions: one input row to many output rows, joined laterally.

``split_words`` is registered as a SQL table function, so it plans as a JVM
``Generate`` inside whole-stage code generation; SQL users call it with
``LATERAL split_words(line, '_')`` and DataFrame users with
``lateral_apply``.  Tokens follow JVM ``split`` semantics: trailing empty
tokens are dropped, leading and interior ones kept, an empty line gives one
empty token.  ``length`` counts Unicode code points.

Any other table function a user registers (a SQL function, or a Python
``@udtf`` via ``spark.udtf.register``) is applied the same way by
``lateral_apply``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SPLIT_WORDS_DDL = r"""
CREATE OR REPLACE TEMPORARY FUNCTION split_words(line STRING, sep STRING)
RETURNS TABLE (pos INT, word STRING, length INT)
RETURN
  SELECT p + 1, w, char_length(w)
  FROM (
    SELECT posexplode(
      CASE
        WHEN line = '' THEN array('')
        WHEN regexp_replace(line, concat('(\\Q', sep, '\\E)+\\z'), '') = '' THEN CAST(array() AS ARRAY<STRING>)
        ELSE split(regexp_replace(line, concat('(\\Q', sep, '\\E)+\\z'), ''), concat('\\Q', sep, '\\E'), -1)
      END) AS (p, w))
"""


def register_split_words(spark: SparkSession) -> None:
    """Register ``split_words(line, sep)`` for SQL use in this session."""
    spark.sql(SPLIT_WORDS_DDL)


def lateral_apply(df: DataFrame, function: str, column: str, *literal_args: str, keep: list[str] | None = None) -> DataFrame:
    """Inner lateral join of ``df`` with the registered table function ``function``.

    Rows for which the function returns nothing disappear.  ``keep`` lists the
    input columns to carry (all by default).
    """
    spark = df.sparkSession
    view = f"__lateral_{abs(hash((function, column, literal_args))) % 10**9}"
    df.createOrReplaceTempView(view)
    args = "".join(f", '{a}'" for a in literal_args)
    cols = ", ".join(f"l.`{c}`" for c in (keep or df.columns))
    return spark.sql(f"SELECT {cols}, f.* FROM {view} l, LATERAL {function}(l.`{column}`{args}) f")
