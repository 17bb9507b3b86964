"""From raw documents to token files: the stages that make a training corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on.  ``run`` writes every stage's result as a table and reads it back, so a
lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from streamlens.llm import queries
from streamlens.session import materialize
from streamlens.sources.tables import read_table

STAGES = [
    ("quality classifier", queries.keep_good),
    ("near-duplicate removal", queries.keep_distinct),
    ("benchmark decontamination", queries.keep_uncontaminated),
    ("mixing to target weights", queries.keep_mix),
    ("token files", queries.write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
