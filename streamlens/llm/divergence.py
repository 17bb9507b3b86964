"""How much the sources of a language differ in their words, and in which.

Terms are counted inside the tasks that read the texts, so a hot source sends
no more than its distinct terms.  Every source, and the language as a whole,
then gives each term a smoothed probability; sources are compared by the
chi-square distance of these.

The terms that set a source apart are its top ``k``.  More occurrences in the
source, fewer in the language and an earlier place in the alphabet can only
raise a term's rank, so a term that ``k`` others beat in all three cannot be
among them.  Every partition keeps the others (its skyband), the skybands are
merged in the same way, and only what is left gets exact values and ranks.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import materialize

#: Probabilities are parts of this.
SCALE = 1_000_000_000
#: Lower-cases A-Z and turns every other ASCII character into a space.
_FOLD = bytes(b if b > 127 or chr(b) in string.ascii_letters else 32 for b in range(256)).lower()
#: Distinct terms that a task holds before it hands them on, and rows between two cuts of a skyband.
HELD_TERMS, HELD_ROWS = 500_000, 50_000


def term_counts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, term, documents, n``: occurrences, and documents with the term."""
    def rows(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        # Both counters got their terms in the same order.
        for (of, origin), (n, documents) in counts.items():
            same = [pa.array([value]).take(pa.array(np.zeros(len(n), np.int64))) for value in (of, origin)]
            yield pa.RecordBatch.from_arrays(
                [*same, pa.array(list(n), pa.binary()).cast(pa.string()),
                 pa.array(list(documents.values()), pa.int64()), pa.array(list(n.values()), pa.int64())],
                names=["lang", "source", "term", "documents", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {}
        for batch in batches:
            for row, (of, origin, body) in enumerate(zip(*(c.to_pylist() for c in batch.columns))):
                terms = body.encode().translate(_FOLD).split()
                n, documents = counts.setdefault((of, origin), (Counter(), Counter()))
                n.update(terms)
                documents.update(dict.fromkeys(terms).keys())
                if row % 64 == 0 and sum(len(n) for n, _ in counts.values()) > HELD_TERMS:
                    yield from rows(counts)
                    counts = {}
        yield from rows(counts)

    found = docs.select(*_groups(lang, source), F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(
        count, "lang string, source string, term string, documents long, n long")
    return found.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))


def _groups(lang: str, source: str) -> tuple[Column, Column]:
    return F.coalesce(F.col(lang), F.lit("")).alias("lang"), F.coalesce(F.col(source), F.lit("")).alias("source")


def skyband(rows: DataFrame, k: int) -> DataFrame:
    """The ``lang, source, term, n, lang_n`` of each partition that fewer than ``k`` others of it dominate.

    A term dominates another of its source if its ``n`` is not smaller, its
    ``lang_n`` not larger, and its UTF-8 bytes come first.
    """
    def reduced(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("lang", "source", "term")])
        group = pc.rank(pc.binary_join_element_wise(table["lang"], table["source"], "\0"), tiebreaker="dense").to_numpy()
        kept = []
        for part in np.split(np.arange(len(group)), np.flatnonzero(np.diff(group)) + 1):
            if len(part) <= k:
                kept += part.tolist()
                continue
            high = np.unique(table["n"].to_numpy()[part], return_inverse=True)[1]
            low = np.unique(table["lang_n"].to_numpy()[part], return_inverse=True)[1]
            # How many of the terms so far dominate a term with these two counts.
            above = np.zeros((high.max() + 1, low.max() + 1), np.int32)
            for start in range(0, len(part), 1024):
                a, b = high[start:start + 1024], low[start:start + 1024]
                for i in np.flatnonzero(above[a, b] < k).tolist():
                    if above[a[i], b[i]] < k:
                        kept.append(part[start + i])
                        above[:a[i] + 1, b[i]:] += 1
        return table.take(np.array(kept))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, waiting, rows = None, [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows > max(HELD_ROWS, len(kept) if kept else 0):
                kept, waiting, rows = reduced(pa.Table.from_batches(waiting + (kept.to_batches() if kept else []))), [], 0
        if rows:
            kept = reduced(pa.Table.from_batches(waiting + (kept.to_batches() if kept else [])))
        if kept:
            yield from kept.to_batches()

    return rows.select("lang", "source", "term", "n", "lang_n").mapInArrow(
        cut, "lang string, source string, term string, n long, lang_n long")


def _probability(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``1 + floor(SCALE * count / total)`` by long division in three steps, which stays within 64 bits."""
    whole, left = count // total, count % total
    for _ in range(3):
        left = left * 1000
        whole, left = whole * 1000 + left // total, left % total
    return whole + 1


def _distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: distance of every two sources of a language over its terms.

    The result has a row for every two sources, so the table of sources, which
    every task holds, is small beside it.
    """
    sources: dict[str, list] = {}
    for row in groups.select("lang", "source", "total").orderBy("lang", "source").toLocalIterator():
        sources.setdefault(row["lang"], []).append((row["source"], row["total"]))
    shared = terms.sparkSession.sparkContext.broadcast(sources)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {of: {name: i for i, (name, _) in enumerate(rows)} for of, rows in shared.value.items()}
        total = {of: np.array([t for _, t in rows], np.int64) for of, rows in shared.value.items()}
        sums = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for of in set(langs.tolist()):
                lists = batch.column(1).filter(pa.array(langs == of))
                size = len(total[of])
                column = np.array([place[of][s] for s in lists.flatten().field("source").to_pylist()])
                row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                n = lists.flatten().field("n").to_numpy()
                sums.setdefault(of, np.zeros((size, size), np.int64))
                step = max(1, 1_000_000 // size)
                for start in range(0, len(lists), step):
                    count = np.zeros((min(step, len(lists) - start), size), np.int64)
                    here = (row >= start) & (row < start + step)
                    count[row[here] - start, column[here]] = n[here]
                    p = _probability(count + 1, total[of])
                    for i in range(size):
                        gap = p[:, i:i + 1] - p
                        sums[of][i] += (gap * gap // p).sum(axis=0)
        out = [(of, shared.value[of][i][0], shared.value[of][j][0], int(s[i, j]))
               for of, s in sums.items() for i in range(len(s)) for j in range(len(s))]
        types = pa.string(), pa.string(), pa.string(), pa.int64()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, types)],
                                         names=["lang", "source", "item", "value"])

    parts = terms.select("lang", "sources").mapInArrow(add, "lang string, source string, item string, value long")
    sums = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where(F.col("source") != F.col("item"))
    return pairs.join(sums, ["lang", "source", "item"], "left").select(
        "lang", "source", "item", F.coalesce("value", F.lit(0)).cast("long").alias("value"))


def audit(docs: DataFrame, least_documents: int = 3, top: int = 200,
          text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """Distances between the sources of every language, and the terms that set each source apart.

    Terms are runs of characters other than ASCII signs, digits and spaces,
    lower-cased in A-Z; a language keeps those in ``least_documents`` of its
    documents.  With ``V`` kept terms and ``N`` occurrences of them, a source or
    language gives a term with ``count`` occurrences the probability ``p = 1 +
    floor(10**9 * (count + 1) / (N + V))``.  The distance of ``p`` to ``q`` is
    ``floor((p - q)**2 / q)``.

    Returns ``lang, source, part, item, value, rank``.  In part ``pair`` each
    other source of the language is an ``item``, with the distances to it summed
    over all kept terms.  In part ``term`` the items are the ``top`` terms of the
    source that are more probable there than in the language, by their distance
    to it.  Ranks are from 1, by falling value, then by the item's bytes.

    Null texts, languages and sources are empty strings; other columns are not
    read.  A language without kept terms has distances of 0.
    """
    counts = term_counts(docs, text, lang, source)
    terms = (counts.groupBy("lang", "term")
             .agg(F.sum("documents").alias("documents"), F.sum("n").alias("lang_n"),
                  F.collect_list(F.struct("source", "n")).alias("sources"))
             .where(F.col("documents") >= least_documents).drop("documents"))
    terms = materialize(terms, "source-terms")
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    each = terms.select("lang", "term", "lang_n", F.inline("sources"))
    sizes = each.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select(*_groups(lang, source)).distinct().join(sizes, ["lang", "source"], "left").join(kept, "lang", "left")
    total = F.coalesce("total", F.lit(0)) + F.coalesce("terms", F.lit(0))
    groups = materialize(groups.select("lang", "source", total.alias("total"),
                                       (F.col("lang_total") + F.col("terms")).alias("lang_total")), "sources")

    def probability(count: str, total: str) -> Column:
        return F.expr(f"1 + CAST({SCALE} AS decimal(10,0)) * CAST({count} + 1 AS decimal(19,0)) div {total}")

    def with_values(rows: DataFrame) -> DataFrame:
        rows = rows.join(groups, ["lang", "source"]).withColumns(
            {"p": probability("n", "total"), "q": probability("lang_n", "lang_total")})
        return rows.where("p > q")

    partial = skyband(with_values(each), top)
    merged = skyband(partial.repartition("lang", "source"), top)
    apart = with_values(merged).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                                       F.expr("(p - q) * (p - q) div q").alias("value"))
    pairs = _distances(terms, groups).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(
        apart.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top))
