"""Benchmark decontamination with an FM-index for each shard of documents.

A task takes its documents in shards of bounded size and indexes the words of
each shard: a suffix array, wavelet-tree ranks over its last column, sampled
suffix positions.  Every window of benchmark words is searched backwards,
located, and overlapping occurrences merge into spans to remove.

Only words of the benchmark get numbers, and a stretch of such words that is
shorter than the shortest window cannot hold one, so the index covers the
stretches that can.  Documents stay where they are: nothing is shuffled.  The
benchmark goes to the tasks in blocks of a fixed size, whatever its own size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from streamlens.llm.fmindex import FMIndex
from streamlens.llm.words import fold, words

WINDOW = 10
#: Words of benchmark texts that a task holds at once; they get 16-bit numbers.
BLOCK_WORDS = 60_000
#: Bytes of text that one index covers, unless a single document has more.
SHARD_BYTES = 6_000_000

_WORD = re.compile(rb"[^ ]+")
_RANGE = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()),
                       T.StructField("items", T.ArrayType(T.StringType())), T.StructField("words", _RANGE),
                       T.StructField("spans", _RANGE)])


class _Phrases:
    """The windows of a block of items as numbers, by window length."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.names = [name for name, _ in items]
        owners: dict[int, dict[tuple[int, ...], set[int]]] = {}
        for item, (_, text) in enumerate(items):
            numbered = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in text]
            width = min(window, len(numbered))
            for i in range(len(numbered) - width + 1 if width else 0):
                owners.setdefault(width, {}).setdefault(tuple(numbered[i:i + width]), set()).add(item)
        self.by_width = [(width, np.array(list(found), np.int64), [sorted(x) for x in found.values()])
                         for width, found in owners.items()]
        self.shortest = min(owners, default=window)


def _blocks(items: DataFrame, name: str, text: str, window: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Items in blocks of up to ``BLOCK_WORDS`` words; a longer one comes in parts that share no window but hold all."""
    block, size = [], 0
    for key, value in items.select(F.col(name).cast("string"), text).toLocalIterator():
        found = words(value)
        part = max(BLOCK_WORDS, window)
        for start in range(0, max(len(found) - window + 1, 1), part - window + 1):
            some = found[start:start + part]
            if block and size + len(some) > BLOCK_WORDS:
                yield block
                block, size = [], 0
            block.append((key, some))
            size += len(some)
    yield block


def _search(texts: list[str | None], phrases: _Phrases, earlier: list[dict | None]) -> list[dict]:
    """What each text of a shard shares with the phrases, added to what earlier blocks found."""
    number = phrases.numbers.get
    per_text = [np.fromiter((number(w, 0) for w in words(t)), np.int64) for t in texts]
    sizes = np.array([len(x) + 1 for x in per_text])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    flat = np.zeros(starts[-1], np.int64)
    for start, x in zip(starts, per_text):
        flat[start:start + len(x)] = x
    out = [before or {"n_words": len(x), "n_hit": 0, "items": [], "words": [], "spans": []}
           for x, before in zip(per_text, earlier)]
    # Stretches of known words that are long enough, each with the break after it.
    known = np.concatenate([[False], flat > 0, [False]])
    begins, ends = np.flatnonzero(known[1:-1] & ~known[:-2]), np.flatnonzero(known[1:-1] & ~known[2:]) + 1
    enough = ends - begins >= phrases.shortest
    change = np.zeros(len(flat) + 2, np.int32)
    np.add.at(change, begins[enough], 1)
    np.add.at(change, ends[enough] + 1, -1)
    kept = np.flatnonzero(np.cumsum(change)[:len(flat)])
    if not len(kept):
        return out
    index = FMIndex(flat[kept])
    edges = np.zeros(len(flat) + 1, np.int32)
    items: dict[int, set[int]] = {}
    for width, windows, owners in phrases.by_width:
        low, high = index.search(windows)
        found = np.flatnonzero(high > low)
        if not len(found):
            continue
        counts = (high - low)[found]
        rows = np.repeat(low[found] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        at = kept[index.locate(rows)]
        np.add.at(edges, at, 1)
        np.add.at(edges, at + width, -1)
        pairs = np.unique(np.stack([np.searchsorted(starts, at, "right") - 1, np.repeat(found, counts)]), axis=1)
        for doc, window in pairs.T.tolist():
            items.setdefault(doc, set()).update(owners[window])
    hit = np.cumsum(edges)[:-1] > 0
    for doc, found in items.items():
        mine = hit[starts[doc]:starts[doc + 1] - 1]
        for span in out[doc]["words"]:
            mine[span["start"]:span["end"]] = True
        begins = np.flatnonzero(mine & ~np.concatenate([[False], mine[:-1]])).tolist()
        ends = (np.flatnonzero(mine & ~np.concatenate([mine[1:], [False]])) + 1).tolist()
        names = {phrases.names[i] for i in found if phrases.names[i] is not None}
        out[doc] = {"n_words": len(mine), "n_hit": int(mine.sum()), "items": sorted(names.union(out[doc]["items"])),
                    "words": [{"start": a, "end": b} for a, b in zip(begins, ends)],
                    "spans": _characters(texts[doc], begins, ends)}
    return out


def _characters(text: str, begins: list[int], ends: list[int]) -> list[dict]:
    """Ranges of words as ranges of characters."""
    raw, spans, chars, done = text.encode("utf-8", "replace"), [], 0, 0
    places = [m.span() for m in _WORD.finditer(fold(text))]
    for first, last in zip(begins, ends):
        start, end = places[first][0], places[last - 1][1]
        chars += len(raw[done:start].decode())
        spans.append({"start": chars, "end": chars + len(raw[start:end].decode())})
        chars, done = spans[-1]["end"], end
    return spans


def find(docs: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
         output: str = "leak", window: int = WINDOW) -> DataFrame:
    """``docs`` with a column ``output``: what each text shares with the items.

    It is a struct of ``n_words``, ``n_hit`` (words inside any shared window),
    ``items`` (names, sorted) and the merged spans to remove, end excluded and
    counted from 0: ``words`` in words and ``spans`` in characters.  A window
    is ``window`` consecutive words of an item; a shorter item is one window;
    an item without words has none.  Items with a null name count for hits and
    are not listed.  A null text has no words.  Every row of ``docs`` comes
    back once, repeated rows too; a column named like ``output`` is replaced.
    """
    docs = docs.drop(output).withColumn(output, F.lit(None).cast(_FOUND))
    for block in _blocks(items, item, item_text, window):
        docs = _scan(docs, text, docs.sparkSession.sparkContext.broadcast(_Phrases(block, window)))
    return docs


def _scan(docs: DataFrame, text: str, phrases) -> DataFrame:
    """One pass with one block of phrases; the last column holds what was found."""
    place = docs.columns.index(text)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(place)), 0).to_numpy(zero_copy_only=False)
            shards = np.cumsum(size, dtype=np.int64) // SHARD_BYTES
            for shard in np.unique(shards):
                rows = np.flatnonzero(shards == shard)
                part = batch.slice(int(rows[0]), len(rows))
                *others, earlier = part.columns
                found = _search(part.column(place).to_pylist(), phrases.value, earlier.to_pylist())
                yield pa.RecordBatch.from_arrays([*others, pa.array(found, to_arrow_type(_FOUND))],
                                                 names=part.schema.names)

    return docs.mapInArrow(scan, docs.schema)
