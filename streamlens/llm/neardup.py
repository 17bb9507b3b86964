"""Near-duplicate documents by DartMinHash.

A document is a weighted set: its five-word shingles, each weighing as often as
it occurs.  Every unit of weight of a shingle is a region at which hashed darts
arrive over time, the same darts in every document.  A document looks only at
darts that arrive before a time chosen so that about ``k log k`` of them hit its
regions; each dart belongs to one of ``k`` coordinates, which keeps its
earliest dart.  Two documents agree at a coordinate with the probability of
their weighted Jaccard similarity, while long documents cost a small number of
darts and not ``k`` hashes for each shingle.

Bands of coordinates propose pairs:

* documents with the same words are one node from the start, so a large group
  of copies costs one signature in the joins;
* within a band's bucket, documents are ordered by how much company they have
  over all their buckets, and each meets the first one and the next few.  A
  small bucket thus meets in full, and a large one in a number of pairs in
  proportion to its size, around the document that the others derive from;
* the share of equal coordinates settles clear pairs; the others are compared
  exactly, on their whole texts: first those with the centre of a bucket, then
  those that are not in one class by then;
* documents of a large bucket that are still in different classes may never
  have met.  Two similar ones share a shingle among their rarest, early enough
  in both that what follows can make up the overlap they need.  A join on those
  shingles finds all such pairs, without pairing what has only a template in
  common.

Classes are the connected components of the similar pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from streamlens.llm.words import words
from streamlens.operators.graph import connected_components
from streamlens.session import discard, materialize

SHINGLE = 5
SIMILARITY = 0.8
ROWS, BANDS = 5, 25
COORDINATES = ROWS * BANDS
#: Documents that each member of a bucket meets after itself, besides the first.
NEIGHBOURS = 6
#: Four standard deviations of the share of equal coordinates at the threshold.
MARGIN = 4 * (SIMILARITY * (1 - SIMILARITY) / COORDINATES) ** 0.5

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """The finaliser of splitmix64: a bijection of 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    """Hash of each word, remembered while the table is small."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingles(text_words: list[bytes], hashes: _WordHashes) -> np.ndarray:
    """Sorted hashes of all shingles, repeated ones included; one of all words if there are fewer than five."""
    h = np.fromiter(map(hashes.__getitem__, text_words), np.uint64, len(text_words))
    width = min(SHINGLE, len(h))
    if not width:
        return h
    n = len(h) - width + 1
    out = np.zeros(n, np.uint64)
    for i in range(width):
        out = _mix(out + h[i:i + n] + _GOLDEN)
    out.sort()
    return out


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted shingle arrays."""
    (ka, na), (kb, nb) = (np.unique(x, return_counts=True) for x in (a, b))
    _, ia, ib = np.intersect1d(ka, kb, assume_unique=True, return_indices=True)
    shared = np.minimum(na[ia], nb[ib]).sum()
    return float(shared / max(len(a) + len(b) - shared, 1))


def regions(flat: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A hash for every unit of weight: the n-th occurrence of a shingle in a document is a region of its own."""
    new = np.ones(len(flat), bool)
    new[1:] = (flat[1:] != flat[:-1]) | (owner[1:] != owner[:-1])
    at = np.arange(len(flat))
    occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
    return _mix(flat + occurrence.astype(np.uint64) * _GOLDEN)


def signatures(documents: list[np.ndarray]) -> np.ndarray:
    """A row of ``COORDINATES`` values for each sorted, non-empty shingle array."""
    out = np.zeros((len(documents), COORDINATES), np.uint32)
    sizes = np.array([len(d) for d in documents])
    owner = np.repeat(np.arange(len(documents)), sizes)
    hit = regions(np.concatenate(documents), owner)
    until = (COORDINATES * np.log(COORDINATES) + 2 * COORDINATES) / sizes
    todo = np.ones(len(documents), bool)
    while todo.any():
        chosen = todo[owner]
        state, of, time = hit[chosen], owner[chosen], np.zeros(chosen.sum())
        found = []
        while len(state):
            state = _mix(state + _GOLDEN)
            # Gaps between arrivals are exponential: darts fall at a constant rate.
            time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53)
            early = time <= until[of]
            state, of, time = state[early], of[early], time[early]
            coordinate = _mix(state ^ _GOLDEN) % np.uint64(COORDINATES)
            # The bits of a positive float sort as the float does.
            found.append(((of * COORDINATES).astype(np.uint64) + coordinate) << np.uint64(32)
                         | time.astype(np.float32).view(np.uint32).astype(np.uint64))
        darts = np.sort(np.concatenate(found))
        cell = (darts >> np.uint64(32)).astype(np.int64)
        first = np.ones(len(darts), bool)
        first[1:] = cell[1:] != cell[:-1]
        doc, coordinate = np.divmod(cell[first], COORDINATES)
        out[doc, coordinate] = (darts[first] & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        # A coordinate without a dart needs a longer look.
        todo &= np.bincount(doc, minlength=len(documents)) < COORDINATES
        until = np.where(todo, until * 2, until)
    return out


def _bands(signature: np.ndarray) -> np.ndarray:
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64) * _GOLDEN, (len(signature), BANDS))
    for i in range(ROWS):
        out = _mix(out + signature[:, i::ROWS].astype(np.uint64) + _GOLDEN)
    return out.view(np.int64)


_SIGNED = pa.schema([("id", pa.int64()), ("same", pa.binary()), ("bands", pa.list_(pa.int64())),
                     ("sketch", pa.binary())])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = _WordHashes()
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            ids, texts = part.column(0).to_pylist(), part.column(1).to_pylist()
            same, sets = [], []
            for key, text in zip(ids, texts):
                found = words(text)
                sets.append(shingles(found, hashes))
                # A text without words is like its exact copies only, a null text like none.
                whole = b"w" + b" ".join(found) if found else b"n%d" % key if text is None else b"t" + text.encode()
                same.append(xxhash.xxh3_128_digest(whole))
            full = [i for i, s in enumerate(sets) if len(s)]
            bands, sketch = [[] for _ in ids], [b""] * len(ids)
            if full:
                signed = signatures([sets[i] for i in full])
                for i, keys, row in zip(full, _bands(signed), _mix(signed.astype(np.uint64)).astype(np.uint16)):
                    bands[i], sketch[i] = keys, row.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(same, pa.binary()),
                                              pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                                             schema=_SIGNED)


@F.pandas_udf(DoubleType())
def _share(a: pd.Series, b: pd.Series) -> pd.Series:
    x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, COORDINATES) for s in (a, b))
    return pd.Series((x == y).mean(axis=1))


#: Not to be computed a second time where its result is filtered.
_equal_share = _share.asNondeterministic()


@F.pandas_udf(DoubleType())
def _text_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    hashes = _WordHashes()
    return pd.Series([similarity(shingles(words(x), hashes), shingles(words(y), hashes)) for x, y in zip(a, b)],
                     dtype="float64")


@F.pandas_udf(ArrayType(LongType()))
def _text_regions(texts: pd.Series) -> pd.Series:
    hashes = _WordHashes()
    found = (shingles(words(x), hashes) for x in texts)
    return pd.Series([regions(x, np.zeros(len(x), np.int8)).view(np.int64) for x in found], dtype=object)


def _proposed_pairs(bands: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` to compare, from rows ``(id, band)``; ``central`` if one leads a bucket of both."""
    bucket = Window.partitionBy("band")
    shared = bands.withColumn("n", F.count(F.lit(1)).over(bucket)).where("n > 1")
    company = shared.groupBy("id").agg(F.sum("n").alias("company"))
    ordered = bucket.orderBy(F.desc("company"), "id")
    met = shared.join(company, "id").select(
        "id", F.first("id").over(ordered).alias("centre"),
        F.collect_list("id").over(ordered.rowsBetween(1, NEIGHBOURS)).alias("others"))
    pairs = met.select("id", "centre", F.explode(F.array_append("others", F.col("centre"))).alias("other")).where("id != other")
    return pairs.groupBy(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).agg(
        F.max(F.col("other") == F.col("centre")).alias("central"))


def _compared(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose whole texts are similar."""
    sides = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("id")).join(docs, "id")
    texts = sides.groupBy("a", "b").agg(F.min(F.when(F.col("id") == F.col("a"), F.col("text"))).alias("ta"),
                                        F.min(F.when(F.col("id") == F.col("b"), F.col("text"))).alias("tb"))
    return texts.where(_text_similarity("ta", "tb") >= SIMILARITY).select("a", "b")


def _unmet(signed: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows ``(id, g)`` of documents in buckets too large for all to meet, whose members are in several groups ``g``."""
    bands = signed.join(groups.toDF("id", "g"), "id", "left").select(
        "id", F.coalesce("g", "id").alias("g"), F.explode("bands").alias("band"))
    mixed = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n"), F.min("g").alias("low"), F.max("g").alias("high"))
    # The first meets all others, and each of the rest as many as NEIGHBOURS after it.
    mixed = mixed.where((F.col("n") > NEIGHBOURS + 2) & (F.col("low") < F.col("high")))
    return bands.join(mixed, "band", "left_semi").select("id", "g").distinct()


def _pairs_by_rare_shingles(sets: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` in different groups that can be similar, from rows ``(id, g, regions)``.

    Regions are ordered alike in all documents: those of one group only, which
    no such pair shares, then the rarer ones first.  If the first region that a
    pair shares has ``left`` regions from it on in one document, they overlap in
    no more than that, which bounds the size of the other document.
    """
    each = sets.select("id", "g", F.size("regions").alias("size"), F.explode("regions").alias("region"))
    weight = sets.groupBy("g").agg(F.count(F.lit(1)).alias("weight"))
    across = each.join(weight, "g").groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.min("g").alias("low"), F.max("g").alias("high"),
        F.max(F.struct("weight", "g"))["g"].alias("main")).where("low < high")
    ordered = each.join(across, "region").groupBy("id", "g", "size").agg(
        F.sort_array(F.collect_list(F.struct("n", "region", "main"))).alias("found"))
    # The smaller document of a pair has at least SIMILARITY times the size of the other.
    early = F.floor(F.size("found") - SIMILARITY * F.col("size") + 1e-6).cast("int") + 1
    places = ordered.where(early > 0).select("id", "g", "size", F.size("found").alias("shared"),
                                             F.posexplode(F.slice("found", F.lit(1), early)).alias("at", "of"))
    left = F.col("shared") - F.col("at")
    places = places.select("id", "g", "size", "of.region", (F.col("g") == F.col("of.main")).alias("main"),
                           (left * (1 + SIMILARITY) / SIMILARITY - F.col("size") + 1e-6).alias("largest"))
    # Members of a region's main group need not meet each other.
    small = places.where("largest >= size").withColumn("with_main", F.explode(
        F.when(F.col("main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))))
    a, b = small.alias("a"), places.alias("b")
    return a.join(b, (F.col("a.region") == F.col("b.region")) & (F.col("a.with_main") == F.col("b.main"))
                  & (F.col("a.g") != F.col("b.g")) & (F.col("a.size") <= F.col("b.size"))
                  & (F.col("b.size") <= F.col("a.largest")) & (F.col("a.size") <= F.col("b.largest"))).select(
        F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _components(links: DataFrame) -> DataFrame:
    """Rows ``(node, group_id)`` of all documents in a link."""
    both = links.unionByName(links.select(F.col("b").alias("a"), "b"))
    return connected_components(both, "a", "b").select(F.col("a").alias("node"), "group_id")


def classes(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Near-duplicate class of every document: columns ``id`` and ``class_id``.

    Documents are in one class if links of similarity 0.8 or more join them;
    ``class_id`` is the smallest id of the class.  ``id`` is an integer column
    that names a document; rows that repeat an id come out once.  Null ids are
    left out.  A null text is in a class of its own, a text without words in
    one with its exact copies.
    """
    docs = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    signed = materialize(docs.mapInArrow(_sign, "id long, same binary, bands array<long>, sketch binary"), "signatures")
    nodes = signed.groupBy("same").agg(F.min("id").alias("node"))
    first = signed.join(nodes.select(F.col("node").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    pairs = _proposed_pairs(first.select("id", F.explode("bands").alias("band")))
    sketches = signed.select("id", "sketch").dropDuplicates(["id"])
    share = (pairs.join(sketches.toDF("a", "sa"), "a").join(sketches.toDF("b", "sb"), "b")
             .select("a", "b", "central", _equal_share("sa", "sb").alias("share"))
             .where(F.col("share") >= SIMILARITY - MARGIN))
    close = materialize(share, "close-pairs")
    clear = F.col("share") >= SIMILARITY + MARGIN
    links = materialize(close.where(clear).select("a", "b").unionByName(
        _compared(close.where(~clear & F.col("central")), docs)), "links")
    # Of the other unclear pairs, only those that would join two groups need their texts.
    groups = _components(links)
    apart = (close.where(~clear & ~F.col("central")).join(groups.toDF("a", "ga"), "a", "left")
             .join(groups.toDF("b", "gb"), "b", "left").where("coalesce(ga, a) != coalesce(gb, b)").select("a", "b"))
    more = materialize(_compared(apart, docs), "links")
    groups = _components(links.unionByName(more))
    sets = materialize(_unmet(first, groups).join(docs, "id").select("id", "g", _text_regions("text").alias("regions"))
                       .dropDuplicates(["id"]), "unmet-documents")
    late = materialize(_compared(_pairs_by_rare_shingles(sets), docs), "links")
    if not late.isEmpty():
        groups = _components(links.unionByName(more).unionByName(late))
    discard(close, links, more, sets, late)
    return (signed.select("id", "same").distinct().join(nodes, "same").join(groups, "node", "left")
            .groupBy("id").agg(F.min(F.coalesce("group_id", "node")).alias("class_id"))
            .withColumnRenamed("id", id))


def keep_one(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each class the one with the smallest id stays.

    All columns stay as they are, and so do rows with a null id.
    """
    found = classes(docs, id, text)
    dropped = found.where(F.col(id) != F.col("class_id")).select(F.col(id).alias("__dropped"))
    return docs.join(dropped, F.col(id) == F.col("__dropped"), "left_anti")
