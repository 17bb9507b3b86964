"""Ordered scans per key that stay parallel when one key is hot.

Many stream operators look back along a key's rows in event order: the
previous reading, a running count, the last marker seen.  The plain Spark
form, a window partitioned by the key, sends every row of a key to one task,
so a key holding a third of the data becomes a third of the job in a single
task.

These helpers split each key's rows into *chunks*: consecutive ranges of a
column that never decreases along the order (event seconds, a line number,
an arrival offset).  Each chunk is scanned by an ordinary window partitioned
by ``(key, chunk)``.  What a chunk needs from the chunks before it (a running
total, a last value, its last few rows) is a small per-chunk table, combined
across chunks by a window over that table and joined back on
``(key, chunk)``.  Only keys that are cut have rows in that table, so it is
made from their rows alone and is small enough to broadcast: the data itself is
exchanged by ``(key, chunk)`` once, however many scans follow.

``cuts`` finds the keys with more rows than a task should sort and cuts each of
them at quantiles of its own rows, so a burst is split as finely as it is
dense: a chunk holds at most about ``target_rows`` rows, or those of a single
value of the column.  When no key is that large, a plain window per key is
already bounded and the scans skip the chunk machinery (``chunk=None``),
saving its shuffles.  The target comes from the session setting
``spark.streamlens.scan.targetRows`` when it is set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding

# Rows per chunk that the scans aim for.  A chunk is sorted by one task, so
# this bounds the largest sort the scans ask for.
DEFAULT_TARGET_ROWS = 1 << 21
# Upper bound on the borders between chunks, which every task holds; chunks of
# tables with more than 2**40 rows grow instead.
MAX_BORDERS = 1 << 20
# Upper bound on ranges of a whole table, which bounds their carry table.
DEFAULT_MAX_CHUNKS = 1 << 16


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


TARGET_ROWS_SETTING = "spark.streamlens.scan.targetRows"


def target_rows_for(df: DataFrame, target_rows: int | None = None) -> int:
    """``target_rows`` if given, else the session setting, else the default."""
    if target_rows:
        return target_rows
    configured = df.sparkSession.conf.get(TARGET_ROWS_SETTING, None)
    return int(configured) if configured else DEFAULT_TARGET_ROWS


def cuts(df: DataFrame, keys: Sequence[str], basis: str, target_rows: int | None = None,
         sized: DataFrame | None = None) -> DataFrame | None:
    """Borders between the chunks of every key with more than ``target_rows`` rows; ``None`` if there is none.

    Rows are counted per key first, in ``sized`` if given: a table with at least
    the rows of ``df`` that is cheaper to read.  Only keys above the target get
    quantiles of ``basis``.  One row per such key: its columns and the sorted
    array ``borders``, at most ``MAX_BORDERS`` values in all.
    """
    target = target_rows_for(df, target_rows)
    sizes = (df if sized is None else sized).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    row = sizes.agg(F.max("n").alias("heaviest"), F.sum("n").alias("total")).first()
    if row["heaviest"] is None or row["heaviest"] <= target:
        return None
    target = max(target, -(-2 * row["total"] // MAX_BORDERS))
    # Chunks of half the target leave room for rows that share a border value.
    steps = max(2, -(-2 * row["heaviest"] // target))
    hot = sizes.where(F.col("n") > target).select(*keys, F.ceil(F.col("n") * 2 / target).cast("int").alias("parts"))
    quantiles = F.percentile_approx(basis, [i / steps for i in range(1, steps)], F.lit(min(20 * steps, 1 << 30)))
    found = _join_on_part(df.select(*keys, basis), hot, keys, how="inner").groupBy(*keys).agg(
        quantiles.alias("q"), F.first("parts").alias("parts"))
    # A lighter key takes as many of the quantiles as it has chunks.
    chosen = F.transform(F.sequence(F.lit(1), F.col("parts") - 1), lambda i: F.get(
        F.col("q"), F.greatest(F.floor(i * steps / F.col("parts")).cast("int") - 1, F.lit(0))))
    found = found.select(*keys, F.array_sort(F.array_distinct(chosen)).alias("borders"))
    return df.sparkSession.createDataFrame(found.collect(), found.schema)


def with_chunk(df: DataFrame, keys: Sequence[str], basis: str, borders: DataFrame, name: str = "__chunk") -> DataFrame:
    """Add the chunk number: 0 for a key without borders, else 1 and how many of its borders lie below ``basis``."""
    placed = _join_on_part(df, borders.withColumnRenamed("borders", "__borders"), keys)
    most = borders.agg(F.max(F.size("borders"))).first()[0] or 1
    # Binary search: each step goes right if the border there is below the value.
    steps = F.array(*[F.lit(1 << i) for i in range(most.bit_length() - 1, -1, -1)])
    below = F.aggregate(steps, F.lit(0), lambda at, step: at + F.when(
        F.get(F.col("__borders"), at + step - 1) < F.col(basis), step).otherwise(0))
    return placed.withColumn(name, F.when(F.col("__borders").isNull(), F.lit(0)).otherwise(below + 1)).drop("__borders")


def chunked(df: DataFrame, keys: Sequence[str], basis: str, target_rows: int | None = None,
            name: str = "__chunk", sized: DataFrame | None = None) -> tuple[DataFrame, str | None]:
    """``df`` with a chunk column, and its name; or ``df`` and ``None`` when no key needs cutting (see ``cuts``)."""
    borders = cuts(df, keys, basis, target_rows, sized)
    return (df, None) if borders is None else (with_chunk(df, keys, basis, borders, name), name)


def in_ranges(df: DataFrame, basis: str, target_rows: int | None = None, max_chunks: int = DEFAULT_MAX_CHUNKS,
              name: str = "__chunk") -> tuple[DataFrame, str | None]:
    """The whole table as one sequence, cut into equal ranges of ``basis``, a column with about one row per value.

    A few rows far away from the others do not widen the ranges.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(basis, [0.01, 0.99], F.lit(1000)).alias("ends")).first()
    target = target_rows_for(df, target_rows)
    if row["n"] <= target or row["ends"] is None:
        return df, None
    span = int(row["ends"][1]) - int(row["ends"][0]) + 1
    width = max(1, math.ceil(span * target / row["n"]), math.ceil(span / max_chunks))
    return df.withColumn(name, F.floor(F.col(basis) / F.lit(width)).cast("bigint")), name


def _of_cut_keys(local: DataFrame, keys: Sequence[str], chunk: str) -> DataFrame:
    """The rows of keys with several chunks; no other key hands anything on.  Without keys, all rows are one sequence."""
    return local.where(F.col(chunk) != 0) if keys else local


def _join_on_part(local: DataFrame, small: DataFrame, part: Sequence[str], how: str = "left") -> DataFrame:
    """Join ``small`` (one row per ``part``), which is broadcast, onto ``local`` with null-safe key equality.

    Null keys form a group of their own in the windows, so they must meet
    their carry row too.  A join that exchanges its sides would deal out
    null-safe keys anew, and the next scan once more.
    """
    renamed = small.select(*[F.col(c).alias(f"__p{i}") for i, c in enumerate(part)],
                           *[F.col(c) for c in small.columns if c not in part])
    cond = [local[c].eqNullSafe(renamed[f"__p{i}"]) for i, c in enumerate(part)]
    joined = local.join(F.broadcast(renamed), cond, how)
    return joined.drop(*[f"__p{i}" for i in range(len(part))])


def _order(order: Sequence[str | Column], reverse: bool) -> list[Column]:
    cols = _cols(order)
    return [c.desc() for c in cols] if reverse else [c.asc() for c in cols]


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], chunk: str | None,
            value: str | Column, how: str, out: str, inclusive: bool = True,
            reverse: bool = False) -> DataFrame:
    """Running ``sum``, ``count``, ``max`` or ``min`` of ``value`` per key.

    ``inclusive=False`` gives the aggregate over the rows strictly before each
    row (null, or 0 for ``count``, when there are none).
    """
    part = [*keys, chunk] if chunk else [*keys]
    val = F.col(value) if isinstance(value, str) else value
    local_fn = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[how]
    carry_fn = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[how]
    w = Window.partitionBy(*part).orderBy(*_order(order, reverse))
    last = 0 if inclusive else -1
    if not chunk:
        plain = local_fn(val).over(w.rowsBetween(UNBOUNDED, last))
        if how == "count":
            plain = plain.cast("bigint")
        return df.withColumn(out, plain)
    local = (
        df.withColumn("__loc", local_fn(val).over(w.rowsBetween(UNBOUNDED, last)))
        .withColumn("__all", local_fn(val).over(Window.partitionBy(*part)))
    )
    totals = _of_cut_keys(local, keys, chunk).groupBy(*part).agg(F.first("__all").alias("__tot"))
    chunk_order = F.col(chunk).desc() if reverse else F.col(chunk).asc()
    wc = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(UNBOUNDED, -1)
    carry = totals.select(*part, carry_fn("__tot").over(wc).alias("__carry"))
    joined = _join_on_part(local, carry, part)
    if how in ("sum", "count"):
        combined = F.when(F.col("__carry").isNull(), F.col("__loc")).when(
            F.col("__loc").isNull(), F.col("__carry")).otherwise(F.col("__carry") + F.col("__loc"))
        if how == "count":
            combined = F.coalesce(combined, F.lit(0)).cast("bigint")
    elif how == "max":
        combined = F.greatest(F.col("__carry"), F.col("__loc"))
    else:
        combined = F.least(F.col("__carry"), F.col("__loc"))
    return joined.withColumn(out, combined).drop("__loc", "__all", "__carry")


def last_nonnull(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], chunk: str | None,
                 value: str | Column, out: str, inclusive: bool = True,
                 reverse: bool = False) -> DataFrame:
    """The latest non-null ``value`` at or before each row (forward fill).

    With ``reverse=True`` it is the earliest non-null value at or after each
    row, which finds "the next row that ..." when ``value`` is a marker.
    """
    part = [*keys, chunk] if chunk else [*keys]
    val = F.col(value) if isinstance(value, str) else value
    w = Window.partitionBy(*part).orderBy(*_order(order, reverse))
    if not chunk:
        return df.withColumn(out, F.last(val, ignorenulls=True).over(w.rowsBetween(UNBOUNDED, 0 if inclusive else -1)))
    local = (
        df.withColumn("__loc", F.last(val, ignorenulls=True).over(
            w.rowsBetween(UNBOUNDED, 0 if inclusive else -1)))
        .withColumn("__rn", F.row_number().over(w))
        .withColumn("__cnt", F.count(F.lit(1)).over(Window.partitionBy(*part)))
    )
    if inclusive:
        ends = _of_cut_keys(local, keys, chunk).where(F.col("__rn") == F.col("__cnt")).select(*part, F.col("__loc").alias("__end"))
    else:
        ends = _of_cut_keys(local, keys, chunk).where(F.col("__rn") == F.col("__cnt")).select(
            *part, F.coalesce(val, F.col("__loc")).alias("__end"))
    chunk_order = F.col(chunk).desc() if reverse else F.col(chunk).asc()
    wc = Window.partitionBy(*keys).orderBy(chunk_order).rowsBetween(UNBOUNDED, -1)
    carry = ends.select(*part, F.last("__end", ignorenulls=True).over(wc).alias("__carry"))
    joined = _join_on_part(local, carry, part)
    return joined.withColumn(out, F.coalesce(F.col("__loc"), F.col("__carry"))).drop(
        "__loc", "__rn", "__cnt", "__carry")


def previous(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], chunk: str | None,
             values: Sequence[str], n: int, out: str) -> DataFrame:
    """``out`` holds up to ``n`` preceding rows of the key, oldest first.

    Each element is a struct of ``values``.  A row near the start of a chunk
    takes the missing rows from the tail of the key's previous non-empty
    chunk.
    """
    part = [*keys, chunk] if chunk else [*keys]
    elem = F.struct(*[F.col(v) for v in values])
    w = Window.partitionBy(*part).orderBy(*_order(order, False))
    if not chunk:
        return df.withColumn(out, F.collect_list(elem).over(w.rowsBetween(-n, -1)))
    local = (
        df.withColumn("__lp", F.collect_list(elem).over(w.rowsBetween(-n, -1)))
        .withColumn("__rn", F.row_number().over(w))
        .withColumn("__cnt", F.count(F.lit(1)).over(Window.partitionBy(*part)))
    )
    tails = (
        _of_cut_keys(local, keys, chunk).where(F.col("__rn") > F.col("__cnt") - F.lit(n))
        .groupBy(*part)
        .agg(F.array_sort(F.collect_list(F.struct(F.col("__rn").alias("rn"), elem.alias("v")))).alias("__t"))
        .select(*part, F.transform("__t", lambda x: x["v"]).alias("__t"))
    )
    # A chunk's halo is the last n rows before it, which may span up to n
    # earlier non-empty chunks when those hold fewer than n rows each.
    wc = Window.partitionBy(*keys).orderBy(F.col(chunk))
    gathered = F.flatten(F.collect_list("__t").over(wc.rowsBetween(-n, -1)))
    halo = (
        tails.select(*part, gathered.alias("__h"))
        .where(F.size("__h") > 0)
        .select(*part, F.slice("__h", F.greatest(F.size("__h") - F.lit(n - 1), F.lit(1)), n).alias("__t"))
    )
    joined = _join_on_part(local, halo, part)
    both = F.when(F.col("__t").isNull(), F.col("__lp")).otherwise(F.concat(F.col("__t"), F.col("__lp")))
    tail_n = F.slice(both, F.greatest(F.size(both) - F.lit(n - 1), F.lit(1)), n)
    result = F.when(F.col("__rn") <= F.lit(n), tail_n).otherwise(F.col("__lp"))
    return joined.withColumn(out, result).drop("__lp", "__rn", "__cnt", "__t")


def prev_value(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], chunk: str | None,
               value: str, out: str) -> DataFrame:
    """The value of ``value`` on the key's immediately preceding row, or null."""
    with_prev = previous(df, keys, order, chunk, [value], 1, "__prev1")
    return with_prev.withColumn(out, F.get(F.col("__prev1"), 0)[value]).drop("__prev1")


def neighbours(df: DataFrame, keys: Sequence[str], order: Sequence[str], chunk: str | None,
               values: Sequence[str], before: str, after: str) -> DataFrame:
    """The key's rows just ``before`` and just ``after`` each row, as structs of ``values``; null where there is none.

    Both come from one sort.  Across chunks only the first and last row of each are compared.
    """
    part = [*keys, chunk] if chunk else [*keys]
    row = F.struct(*values)
    w = Window.partitionBy(*part).orderBy(*order)
    local = df.withColumns({before: F.lag(row).over(w), after: F.lead(row).over(w)})
    if not chunk:
        return local
    first, last = F.col(before).isNull(), F.col(after).isNull()
    across = Window.partitionBy(*keys).orderBy(chunk, *order)
    ends = _of_cut_keys(local, keys, chunk).where(first | last).select(
        *part, F.when(first, F.lag(row).over(across)).alias("__before"), F.when(last, F.lead(row).over(across)).alias("__after"))
    carry = ends.groupBy(*part).agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("__before", "__after")])
    return _join_on_part(local, carry, part).withColumns({
        before: F.coalesce(before, F.when(first, F.col("__before"))),
        after: F.coalesce(after, F.when(last, F.col("__after")))}).drop("__before", "__after")
