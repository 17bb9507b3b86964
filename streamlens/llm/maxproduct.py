"""Exact search for the largest inner products of integer vectors.

Vectors are grouped by length into buckets.  The longest ones are compared with
every query first, which tells how large a product has to be.  A bucket whose
vectors are all too short for a query is never sent to it.  In the others, the
product needed and the bucket's greatest length give the smallest cosine that
can still matter: if it is low, only vectors that are too short are left out;
if it is high, a vector must lie near the query in every single coordinate, and
the coordinate that leaves the fewest candidates picks them.  Candidates are
then verified by their exact products.

Vectors that are equal in all components are one entry with their smallest ids,
so a vector that a third of the rows share is compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import materialize

BUCKET_VECTORS, BLOCK_QUERIES = 4096, 1024
#: Length classes within a doubling of the squared length; 64-bit products allow 63 doublings.
CLASSES = 8
#: From this cosine on, single coordinates leave fewer candidates than lengths do.
COORDINATE_COSINE = 0.5
#: Room for rounding when bounds are compared; products themselves are exact.
SLACK = 1e-9


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


class Bucket:
    """Vectors of similar length, longest first, and their order along every coordinate."""

    def __init__(self, vectors: np.ndarray, first_ids: np.ndarray):
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.order = np.argsort(-lengths, kind="stable")
        self.vectors, self.ids, self.lengths = vectors[self.order], first_ids[self.order], lengths[self.order]
        unit = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.along = np.argsort(unit, axis=0, kind="stable")
        self.sorted = np.take_along_axis(unit, self.along, axis=0)

    def candidates(self, queries: np.ndarray, needed: np.ndarray) -> Iterator[np.ndarray | slice]:
        """For each query, the places of all vectors whose product with it can reach ``needed``."""
        size = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            shortest = np.where(needed > 0, needed / size, 0.0)
            cosine = np.where(needed > 0, shortest / self.lengths[0] if self.lengths[0] else np.inf, 0.0) - SLACK
            unit = queries / np.maximum(size, 1e-300)[:, None]
        by_length = np.searchsorted(-self.lengths, -shortest * (1 - SLACK), side="right")
        # An angle of at most `turn` to the query bounds the angle to each axis from both sides.
        near = np.flatnonzero((cosine >= COORDINATE_COSINE) & (cosine <= 1))
        turn, axis = np.arccos(cosine[near])[:, None], np.arccos(np.clip(unit[near], -1, 1))
        low = np.cos(np.minimum(axis + turn, np.pi)) - SLACK
        high = np.cos(np.maximum(axis - turn, 0)) + SLACK
        start = np.stack([np.searchsorted(s, v) for s, v in zip(self.sorted.T, low.T)], axis=1)
        end = np.stack([np.searchsorted(s, v, side="right") for s, v in zip(self.sorted.T, high.T)], axis=1)
        best = (end - start).argmin(axis=1)
        found = {q: self.along[start[i, c]:end[i, c], c] for i, (q, c) in enumerate(zip(near.tolist(), best.tolist()))}
        for q in range(len(queries)):
            if cosine[q] > 1:
                yield slice(0, 0)
            else:
                yield found[q] if q in found and len(found[q]) < by_length[q] else slice(0, by_length[q])

    def best(self, query: np.ndarray, places: np.ndarray | slice, needed: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Original places and products of the ``k`` best of the candidates; equal products go by first id."""
        products = self.vectors[places] @ query
        good = np.flatnonzero(products >= needed)
        if len(good) > k:
            cut = np.partition(products[good], len(good) - k)[len(good) - k]
            good = good[products[good] >= cut]
        ids = self.ids[places][good]
        good = good[np.lexsort((ids, -products[good]))[:k]]
        return self.order[places][good], products[good]


def _compare(pairs: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows that every query finds in each bucket, from blocks of both."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored, asked in zip(*batch.columns):
                ids = stored.values.field("ids").to_pylist()
                vectors, queries = (_matrix(side.values.field("vector")) for side in (stored, asked))
                if np.abs(vectors).max() * float(np.abs(queries).max()) * vectors.shape[1] < 2**53:
                    vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)  # these hold the same sums
                bucket = Bucket(vectors, np.array([i[0] for i in ids]))
                needed = asked.values.field("needed").to_numpy(zero_copy_only=False).astype(np.float64)
                needed = np.where(np.isnan(needed), -np.inf, needed)
                out = []
                for query, q, least, places in zip(asked.values.field("id").to_pylist(), queries, needed,
                                                   bucket.candidates(queries, needed)):
                    at, products = bucket.best(q, places, least, k + 1)
                    found = [(-s, i) for p, s in zip(at.tolist(), products.astype(np.int64).tolist()) for i in ids[p] if i != query]
                    out += [(query, i, -s) for s, i in sorted(found)[:k]]
                columns = zip(*out) if out else ((), (), ())
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])

    return pairs.select("stored", "asked").mapInArrow(compare, "query_id long, vec_id long, score long")


def search(vectors: DataFrame, queries: DataFrame, k: int, id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products with each row of ``queries``.

    Both have the integer column ``id`` and the column ``vector``, an array of
    integers whose products fit in 64 bits.  Returns ``query_id, rank`` (from
    1)``, vec_id, score``; equal scores rank by the smaller id, and a query does
    not find its own id.  All rows come back if there are fewer than ``k``.
    Rows take no part if their id, their vector or one of its components is
    null, if they have none, or another number of components than most.  Rows that
    repeat an id and a vector count once; an id has one vector.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"))
        whole = (F.size("vector") > 0) & F.forall("vector", lambda v: v.isNotNull())
        return rows.where(F.col("id").isNotNull() & whole).distinct()

    rows = usable(vectors)
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = F.size("vector") == (common["n"] if common else 0)
    # More than k + 1 copies of a vector cannot show up in one answer.
    copies = Window.partitionBy("vector").orderBy("id")
    entries = (rows.where(size).withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
               .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v)
    entries = entries.withColumn("class", F.floor(F.log2(square + 1) * CLASSES).cast("int"))

    # Buckets are numbered from the longest class down; their table has at most 64 * CLASSES rows.
    bounds, buckets, first, held = [], 0, 0, 0
    for row in entries.groupBy("class").count().orderBy(F.desc("class")).collect():
        blocks = -(-row["count"] // BUCKET_VECTORS)
        if held < BUCKET_VECTORS:
            taken = min(blocks, -(-(BUCKET_VECTORS - held) * blocks // row["count"]))
            first, held = buckets + taken, held + row["count"] * taken // blocks
        bounds.append((row["class"], buckets, blocks, 2.0 ** ((row["class"] + 1) / CLASSES / 2)))
        buckets += blocks
    spark = vectors.sparkSession
    classes = F.broadcast(spark.createDataFrame(bounds, "class int, start int, blocks int, length double"))
    stored = (entries.join(classes, "class")
              .withColumn("bucket", (F.col("start") + F.pmod(F.xxhash64("vector"), F.col("blocks"))).cast("int"))
              .groupBy("bucket").agg(F.collect_list(F.struct("ids", "vector")).alias("stored")))
    asked = usable(queries).where(size)
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def met(asked: DataFrame, of: DataFrame) -> DataFrame:
        """Found rows, where ``asked`` has each query once for every bucket that it goes through."""
        spread = asked.groupBy("bucket", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(
            F.collect_list(F.struct("id", "vector", "needed")).alias("asked"))
        return _compare(of.join(spread, "bucket"), k)

    some = asked.withColumns({"needed": F.lit(None).cast("long"), "bucket": F.explode(F.sequence(F.lit(0), F.lit(max(first - 1, 0))))})
    longest = materialize(met(some, stored.where(F.col("bucket") < first)), "longest-vectors")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    needed = (longest.withColumn("n", F.row_number().over(order)).where(F.col("n") == k)
              .select(F.col("query_id").alias("id"), F.col("score").alias("needed")))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v))
    # A query goes on to the buckets whose greatest length can still give the product it needs.
    ends = F.array(F.lit(first), *[F.when(F.col("needed").isNull() | (length * (bound * (1 + SLACK)) >= F.col("needed")), start + n)
                                   for _, start, n, bound in bounds])
    rest = (asked.join(needed, "id", "left").withColumn("end", F.array_max(ends)).where(F.col("end") > first)
            .withColumn("bucket", F.explode(F.sequence(F.lit(first), F.col("end") - 1))).drop("end"))
    found = longest.unionByName(met(rest, stored.where(F.col("bucket") >= first)))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
