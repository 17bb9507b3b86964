"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors gives a graph of nearest neighbours.  The graph
is cut into partitions of equal size with few edges between them, and a small
neural network learns from a vector where its neighbours lie.  The network puts
every vector into its most probable partition; a query looks through several
of its most probable ones, as many as the sample needs to keep its own
neighbours, and candidates are ranked by exact inner products.

Vectors that are equal in all components are one entry with their smallest ids,
so a vector that a third of the rows share is compared once.  Partitions are
searched in blocks of bounded size, each with blocks of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import materialize

#: Vectors that the graph and the network are fitted on, at most about.
SAMPLE = 12_000
#: Partitions, and vectors that make one more beyond them; the sample allows one for 50 of its vectors.
PARTITIONS, PARTITION_VECTORS = 16, 200_000
#: Share of a sampled vector's neighbours that the partitions looked through must hold.
COVERAGE = 0.97
GRAPH_NEIGHBOURS = 10
HIDDEN = 128
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024


@dataclass(frozen=True)
class Router:
    """The network: one hidden layer, then a probability for each partition."""

    layers: tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
    probes: int

    @property
    def partitions(self) -> int:
        return len(self.layers[3])

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.layers
        z = np.maximum(_unit(x) @ a + b, 0) @ c + d
        z = np.exp(z - z.max(axis=1, keepdims=True))
        return z / z.sum(axis=1, keepdims=True)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _neighbours(sample: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Places of the nearest sampled vectors of each, one block of rows to a task."""
    spark = sample.sparkSession
    shared = spark.sparkContext.broadcast(vectors)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in batch.column(0).to_pylist():
                rows = np.arange(start, min(start + 500, len(shared.value)))
                near = shared.value[rows] @ shared.value.T
                near[np.arange(len(rows)), rows] = -np.inf
                k = min(GRAPH_NEIGHBOURS, len(shared.value) - 1)
                top = np.argpartition(-near, k - 1, axis=1)[:, :k]
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(top.tolist(), pa.list_(pa.int64()))],
                                                 names=["row", "near"])

    blocks = spark.range(0, len(vectors), 500, numPartitions=max(1, len(vectors) // 500))
    found = blocks.mapInArrow(nearest, "row long, near array<long>").collect()
    return np.array([r["near"] for r in sorted(found)])


def cut_graph(near: np.ndarray, partitions: int, start: np.ndarray, rounds: int = 15) -> np.ndarray:
    """Partition of every node: equal sizes, neighbours together where there is room.

    Nodes begin in equal runs of the order ``start``.  In each round they move
    to the partition with most of their neighbours, those with the clearest
    preference first, as long as it has room.
    """
    n = len(near)
    part = np.empty(n, np.int64)
    part[np.argsort(start, kind="stable")] = np.arange(n) * partitions // n
    edges = np.concatenate([np.stack([np.repeat(np.arange(n), near.shape[1]), near.ravel()]),
                            np.stack([near.ravel(), np.repeat(np.arange(n), near.shape[1])])], axis=1)
    room = -(-n // partitions)
    for _ in range(rounds):
        votes = np.bincount(edges[0] * partitions + part[edges[1]], minlength=n * partitions).reshape(n, partitions)
        liked = np.argsort(-votes, axis=1, kind="stable")
        first = np.take_along_axis(votes, liked[:, :2], axis=1)
        size, moved = [0] * partitions, np.empty(n, np.int64)
        for node in np.argsort(first[:, 1] - first[:, 0], kind="stable").tolist() if partitions > 1 else range(n):
            for choice in liked[node].tolist():
                if size[choice] < room:
                    size[choice] += 1
                    moved[node] = choice
                    break
        if (moved == part).all():
            break
        part = moved
    return part


def _fit(x: np.ndarray, target: np.ndarray, seed: int = 1, epochs: int = 40) -> tuple[np.ndarray, ...]:
    """Train the network on soft targets with Adam."""
    rng = np.random.default_rng(seed)
    layers = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, (1 / HIDDEN) ** 0.5, (HIDDEN, target.shape[1])), np.zeros(target.shape[1])]
    mean, square, step = [0.0] * 4, [0.0] * 4, 0
    for epoch in range(epochs):
        for rows in np.array_split(rng.permutation(len(x)), max(1, len(x) // 256)):
            a, b, c, d = layers
            hidden = np.maximum(x[rows] @ a + b, 0)
            z = hidden @ c + d
            p = np.exp(z - z.max(axis=1, keepdims=True))
            error = (p / p.sum(axis=1, keepdims=True) - target[rows]) / len(rows)
            back = (error @ c.T) * (hidden > 0)
            step += 1
            rate = 3e-3 * (1 - epoch / epochs)
            for i, g in enumerate((x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
                mean[i] = 0.9 * mean[i] + 0.1 * g
                square[i] = 0.999 * square[i] + 0.001 * g * g
                layers[i] = layers[i] - rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return tuple(layers)


def train(entries: DataFrame, vector: str = "vector", sample: int = SAMPLE, partitions: int = PARTITIONS) -> Router:
    """Fit partitions and network on about ``sample`` of the vectors, chosen by hash."""
    size = entries.count()
    share, partitions = sample / max(size, 1), max(partitions, size // PARTITION_VECTORS)
    place = F.pmod(F.xxhash64(F.lit(7), F.col(vector)), F.lit(1 << 20)) / (1 << 20)
    chosen = entries.where(place < share).select(vector, place.alias("place"))
    rows = sorted(chosen.collect(), key=lambda r: (r["place"], r[vector]))
    x = np.array([r[vector] for r in rows], np.float64)
    partitions = max(1, min(partitions, len(x) // 50))
    if partitions == 1:
        return Router((np.zeros((x.shape[1] if len(x) else 1, 1)), np.zeros(1), np.zeros((1, 1)), np.zeros(1)), 1)
    near = _neighbours(chosen, x)
    unit = _unit(x)
    main = np.linalg.svd(unit - unit.mean(axis=0), full_matrices=False)[2][0]
    part = cut_graph(near, partitions, unit @ main)
    # A vector belongs where it is and where its neighbours are.
    target = np.zeros((len(x), partitions))
    np.add.at(target, (np.repeat(np.arange(len(x)), near.shape[1]), part[near].ravel()), 1 / near.shape[1])
    target = 0.5 * target + 0.5 * np.eye(partitions)[part]
    held = np.arange(len(x)) % 10 == 0
    router = Router(_fit(unit[~held], target[~held]), partitions)
    p = router.probabilities(x)
    home = p.argmax(axis=1)
    rank = np.empty_like(p, np.int64)
    np.put_along_axis(rank, np.argsort(-p, axis=1), np.broadcast_to(np.arange(partitions), p.shape), axis=1)
    # How far down a held-out vector's list of partitions its neighbours lie.
    needed = np.take_along_axis(rank[held], home[near[held]], axis=1)
    probes = next(m for m in range(1, partitions + 1) if (needed < m).mean() >= COVERAGE or m == partitions)
    return Router(router.layers, probes)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _routed(rows: DataFrame, router: Router, probes: int) -> DataFrame:
    """``rows``, whose last column is the vector, once for each of the ``probes`` most probable partitions."""
    shared = rows.sparkSession.sparkContext.broadcast(router)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                p = shared.value.probabilities(_matrix(batch.column(batch.num_columns - 1)))
                top = np.argsort(-p, axis=1, kind="stable")[:, :probes]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(top.tolist(), pa.list_(pa.int64()))],
                                                 names=[*batch.schema.names, "parts"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema.fields)
    routed = rows.mapInArrow(route, f"{fields}, parts array<long>")
    return routed.withColumn("part", F.explode("parts")).drop("parts")


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``part, blocks``: how many blocks of about ``size`` rows each partition needs."""
    return rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"))


def _of_hash(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.col("blocks")).cast("int")


def _compare(stored: DataFrame, routed: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows that each routed query finds in every block of its partition; each pair of blocks is a row."""
    sizes = F.broadcast(_blocks(stored, BLOCK_VECTORS))
    vectors = stored.join(sizes, "part").withColumn("block", _of_hash("ids")).groupBy("part", "block").agg(
        F.collect_list(F.struct("ids", "vector")).alias("stored"))
    groups = F.broadcast(_blocks(routed, BLOCK_QUERIES))
    queries = (routed.join(groups, "part").withColumn("group", _of_hash("id")).drop("blocks").join(sizes, "part")
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .groupBy("part", "block", "group").agg(F.collect_list(F.struct("id", "vector")).alias("asked")))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored_rows, query_rows in zip(*batch.columns):
                ids, x = stored_rows.values.field("ids"), _matrix(stored_rows.values.field("vector"))
                asked_ids, q = query_rows.values.field("id").to_pylist(), _matrix(query_rows.values.field("vector"))
                scores = q @ x.T
                last = max(len(x) - k - 1, 0)
                # Everything that may equal the last place, with room for the rounding of another order of sums.
                least = np.partition(scores, last, axis=1)[:, last] - 1e-12 * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
                out = []
                for row, query in enumerate(asked_ids):
                    near = np.flatnonzero(scores[row] >= least[row])
                    # The same sum for the same pair, wherever it is computed.
                    exact = (x[near] * q[row]).sum(axis=1).tolist()
                    found = [(-s, i) for s, at in zip(exact, near.tolist()) for i in ids[at].as_py() if i != query]
                    out += [(query, i, -s) for s, i in sorted(found)[:k]]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(
                    zip(*out), (pa.int64(), pa.int64(), pa.float64()))] if out else [
                    pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=["query_id", "vec_id", "score"])

    pairs = vectors.join(queries, ["part", "block"])
    return pairs.select("stored", "asked").mapInArrow(rank, "query_id long, vec_id long, score double").distinct()


def search(vectors: DataFrame, queries: DataFrame, k: int, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``, by inner product.

    Both have the integer column ``id`` and the array column ``vector``.
    Returns ``query_id, rank`` (from 1)``, vec_id, score``; equal scores rank
    by the smaller id, and a query does not find its own id.  Vectors take no
    part if they or their id are null, if all components are zero, if one is
    null or not finite, or if their length is not the most common one.  Rows
    that repeat an id and a vector count once.
    """
    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
        finite = F.forall("vector", lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0)).distinct()

    rows = usable(vectors)
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = lengths["n"] if lengths else 1
    rows, asked = (r.where(F.size("vector") == length) for r in (rows, usable(queries)))
    # More than k + 1 copies of a vector cannot show up in one answer.
    copies = Window.partitionBy("vector").orderBy("id")
    entries = (rows.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
               .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids", "vector"))
    router = train(entries)
    stored = _routed(entries, router, 1)
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)

    found = materialize(best(_compare(stored, _routed(asked, router, router.probes), k)), "neighbours")
    # Small partitions may hold fewer than k rows: such queries look through all of them.
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = asked.join(full, "id", "left_anti")
    if router.probes < router.partitions and short.limit(1).count():
        more = best(_compare(stored, _routed(short, router, router.partitions), k))
        found = found.join(short.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(more)
    return found.select("query_id", "rank", "vec_id", "score")
