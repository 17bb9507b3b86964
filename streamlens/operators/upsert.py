"""Keyed upserts and their changelogs.

An upsert stream sets a key's value; applied in order from an empty table,
the table holds each key's last value.  ``latest_values`` computes that table
with one aggregation (``max_by`` on the change order, combined on the map side
so a hot key is reduced before the shuffle).  ``upsert_changelog`` says what
each change did, from the key's previous change, found with the chunked
scans so that a hot key stays parallel.  A null value can mean "delete" for
log-compacted topics (``tombstones_delete=True``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.operators import sequence as seq_ops


def latest_values(changes: DataFrame, key: str, order: Sequence[str], values: Sequence[str],
                  tombstones_delete: bool = False, tombstone: str | None = None) -> DataFrame:
    """The table after all changes: one row per key with its last ``values``.

    ``order`` lists the columns that order changes within a key, most
    significant first.  With ``tombstones_delete``, a key whose last change
    has a null ``tombstone`` column is removed.
    """
    ordering: Column = F.struct(*[F.col(o) for o in order]) if len(order) > 1 else F.col(order[0])
    carried = [*values, *[o for o in order if o not in values]]
    picked = changes.groupBy(key).agg(F.max_by(F.struct(*[F.col(v) for v in carried]), ordering).alias("__r"))
    out = picked.select(key, *[F.col(f"__r.{v}").alias(v) for v in carried])
    if tombstones_delete:
        out = out.where(F.col(tombstone or values[0]).isNotNull())
    return out


def upsert_changelog(changes: DataFrame, key: str, order: str, value: str,
                     chunk_rows: int | None = None) -> DataFrame:
    """One row per change: ``order, key, kind, old_<value>, new_<value>``.

    ``kind`` is ``insert`` when the key had no row, ``unchanged`` when the
    value is the same (two nulls are the same), else ``update``.
    """
    chunked, chunk = seq_ops.chunked(changes, [key], order, chunk_rows)
    prev = seq_ops.previous(chunked, [key], [order], chunk, [value], 1, "__p")
    had_row = F.size("__p") > 0
    old = F.get(F.col("__p"), 0)[value]
    kind = (F.when(~had_row, F.lit("insert"))
            .when(old.eqNullSafe(F.col(value)), F.lit("unchanged"))
            .otherwise(F.lit("update")))
    return prev.select(order, key, kind.alias("kind"), old.alias(f"old_{value}"),
                       F.col(value).alias(f"new_{value}"))
