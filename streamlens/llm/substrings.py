"""Long repeated substrings, removed at every place where they occur.

A byte goes if it lies in a string of 200 bytes that starts at two places or
more.  That asks which suffixes of the corpus agree with a neighbour in their
first 200 bytes once they are sorted.  Sorting all suffixes would move the
corpus many times over, so two things thin them out without loss:

* Windows of 200 bytes are grouped under anchors.  A window's anchor is the
  stretch of 100 bytes inside it with the smallest hash, so equal windows have
  equal anchors at equal places.  A window under an anchor that occurs once
  does not repeat.
* Neighbouring windows under one anchor repeat together if all their bytes
  together do.  Only where the edge of a repeated passage lies among them are
  they sorted one by one.

Both rounds are the same distributed merge sort.  A string is a short sequence
of symbols, hashes of its parts, for order matters only as far as equal
prefixes meet.  Tasks sort their strings into runs, front-coded: each string
leaves out the symbols it shares with the one before.  Runs are exchanged by
ranges of the first symbol and combined with a loser tree that keeps, for every
contender, how much it shares with the last winner, and never compares those
symbols again.  Strings that repeat inside a run are settled there and travel
as one, so no passage, however common, gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.session import materialize

LENGTH, ANCHOR = 200, 100
#: Bytes of text whose strings make one run, unless a single document has more.
RUN_BYTES = 8_000_000
#: Strings that meet in one range and are merged in memory, about.
RANGE_STRINGS = 250_000
#: Strings with a first symbol more frequent than this in a run are dealt out by both symbols.
FREQUENT = 8

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(20250602).integers(0, 2**64, 256, dtype=np.uint64)
#: Bits of an anchor's hash that give way to its place.
_LOW = np.uint64(0xFFFFFFFF)
#: ``shared`` has bit 1 if another string has the same first symbol only, bit 2 if one is equal.
_ENTRY = np.dtype([("key", "<i8"), ("start", "<u4"), ("more", "u1"), ("shared", "u1")])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Hashes:
    """Hashes of any substrings of a text, from sums over its prefixes."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        cls = type(self)
        if len(cls.powers) <= len(data):
            size = 2 * len(data) + 2
            for name, base in (("powers", _BASE), ("inverses", pow(_BASE, -1, 2**64))):
                factors = np.full(size, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[np.frombuffer(data, np.uint8)] * cls.powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.inverses[start] + (end - start).astype(np.uint64))


def anchored(hashes: _Hashes, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text, and the first and the last window start under each."""
    begin = np.arange(size - ANCHOR + 1)
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    least = (hashes.of(begin, begin + ANCHOR) & ~_LOW) | begin.astype(np.uint64)
    width, have = LENGTH - ANCHOR + 1, 1
    while 2 * have <= width:
        least, have = np.minimum(least[:-have], least[have:]), 2 * have
    if have < width:
        least = np.minimum(least[:len(least) - (width - have)], least[width - have:])
    anchor = (least & _LOW).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    return anchor[first], first, np.append(first[1:], len(anchor)) - 1


def _grouped(text: bytes) -> tuple[np.ndarray, ...]:
    """One string for each anchor: the anchor, then all bytes of its windows with the anchor's place."""
    hashes = _Hashes(text)
    anchor, first, last = anchored(hashes, len(text))
    around = _mix(hashes.of(first, last + LENGTH) + (anchor - first).astype(np.uint64))
    # Anchors have the smallest hashes, which would nearly all fall into the first ranges.
    return _mix(hashes.of(anchor, anchor + ANCHOR)), around, first, last - first


def _single(text: bytes, ranges: np.ndarray) -> tuple[np.ndarray, ...]:
    """One string for each window start in ``ranges``: its first and its second half."""
    hashes = _Hashes(text)
    sizes = ranges[:, 1] + 1
    start = np.repeat(ranges[:, 0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    middle = start + LENGTH // 2
    return hashes.of(start, middle), hashes.of(middle, start + LENGTH), start, np.zeros(len(start), np.int64)


# --- runs

def _planes(values: np.ndarray) -> bytes:
    """The first byte of every value, then every second byte and so on: equal bytes meet, and exchanges compress them."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: bytes, kind: np.dtype, n: int, at: int) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8, n * size, at).reshape(size, n).T).reshape(-1).view(kind)


def _pack(symbols: np.ndarray, entries: np.ndarray) -> bytes:
    """A sorted run, front-coded: what each string shares with the one before, then only its other symbols."""
    same = symbols[1:] == symbols[:-1]
    shared = np.zeros(len(symbols), np.uint8)
    shared[1:] = same[:, 0] + (same[:, 0] & same[:, 1])
    return b"".join([len(symbols).to_bytes(4, "little"), shared.tobytes(), _planes(entries),
                     _planes(symbols[shared < 1, 0]), _planes(symbols[shared < 2, 1])])


def _unpack(run: bytes) -> tuple[list[int], list[list[int]], np.ndarray]:
    n = int.from_bytes(run[:4], "little")
    shared = np.frombuffer(run, np.uint8, n, 4)
    entries = _from_planes(run, _ENTRY, n, 4 + n)
    symbols, at = np.zeros((n, 2), np.uint64), 4 + n + n * _ENTRY.itemsize
    for column in range(2):
        # A symbol left out is that of the last string that had one.
        has = shared <= column
        coded = _from_planes(run, np.uint64, int(has.sum()), at)
        symbols[:, column] = coded[np.cumsum(has) - 1]
        at += coded.nbytes
    return shared.tolist(), symbols.tolist(), entries


def runs(symbols: np.ndarray, entries: np.ndarray, ranges: int, least: int) -> tuple[list[tuple[int, bytes]], np.ndarray]:
    """Sorted runs by range, and the entries that are settled inside this run.

    Of strings that are equal, the first travels, marked as shared, and the
    others are settled.  Both symbols keep all their bits: where many texts go
    on differently after a common passage, the second alone tells them apart.
    Where one shared symbol counts (``least``), strings that share it meet in
    one range, but for the many of a frequent symbol: they are known to repeat
    it, and may miss an equal string elsewhere.
    """
    order = np.lexsort((symbols[:, 1], symbols[:, 0]))
    symbols, entries = symbols[order], entries[order]
    same = symbols[1:] == symbols[:-1]
    equal = np.concatenate([[False], same.all(axis=1), [False]])
    entries["shared"][equal[:-1] | equal[1:]] = 2
    settled, stays = entries[equal[:-1]], ~equal[:-1]
    symbols, entries = symbols[stays], entries[stays]
    start = np.flatnonzero(np.concatenate([[True], symbols[1:, 0] != symbols[:-1, 0]])[:len(symbols)])
    count = np.diff(np.append(start, len(symbols)))
    often = np.repeat(count > FREQUENT, count)
    entries["shared"] |= often
    often[start] = False
    often |= least == 2
    dealt = np.where(often, _mix(symbols[:, 0] ^ symbols[:, 1]), symbols[:, 0])
    place = ((dealt >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    by = np.argsort(place, kind="stable")
    edges = np.searchsorted(place[by], np.arange(ranges + 1))
    return [(r, _pack(symbols[by[a:b]], entries[by[a:b]])) for r, (a, b) in enumerate(zip(edges, edges[1:])) if b > a], settled


def merge(packed: list[bytes]) -> np.ndarray:
    """Entries of all runs in sorted order; ``shared`` gains what each has in common with its neighbours."""
    shares, strings, entries = zip(*map(_unpack, packed))
    k = len(packed)
    base = np.cumsum([0, *map(len, strings)]).tolist()
    end = [1 << 64, 0]
    for s in strings:
        s.append(end)
    at, head, known = [0] * k, [s[0] for s in strings], [0] * k

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser.  ``known`` is what each shares with the last string put out."""
        both = known[a]
        if both != known[b]:
            return (a, b) if both > known[b] else (b, a)
        x, y = head[a], head[b]
        while both < 2 and x[both] == y[both]:
            both += 1
        if both == 2 or x[both] < y[both]:
            known[b] = both
            return a, b
        known[a] = both
        return b, a

    # The loser of each match stays at its node; nodes k to 2k-1 are the runs.
    winners, losers = [0] * k + list(range(k)), [0] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if k > 1 else 0
    order, before = [], []
    for _ in range(base[-1]):
        place = at[winner]
        order.append(base[winner] + place)
        before.append(known[winner])
        at[winner] = place = place + 1
        head[winner] = strings[winner][place]
        known[winner] = shares[winner][place] if place < len(shares[winner]) else 0
        node = (winner + k) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1
    out = np.concatenate(entries)[order]
    # One shared symbol and two are also the values of the two bits.
    before = np.array([*before, 0], np.uint8)
    out["shared"] |= before[:-1] | before[1:]
    return out


# --- jobs

_FOUND = "key long, start int, more int, shared int"


def _rows(entries: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(entries[n].astype(t)) for n, t in (
        ("key", np.int64), ("start", np.int32), ("more", np.int32), ("shared", np.int32))], names=["key", "start", "more", "shared"])


def _sorted_neighbours(texts: DataFrame, strings, least: int, expected: int) -> DataFrame:
    """Merge sort of the strings of all texts: entries that share ``least`` symbols (1 or 2) with another.

    ``texts`` has the columns ``id``, ``key`` and ``text``, and what else
    ``strings`` takes after the text.  About ``expected`` strings decide the
    number of ranges, so that a range stays small however many texts there are.
    """
    ranges = max(4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-expected // RANGE_STRINGS))

    def make_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, entries, size = [], [], 0

        def send() -> pa.RecordBatch:
            packed, settled = runs(np.concatenate(symbols), np.concatenate(entries), ranges, least)
            # Settled entries ride along, each lot in any one range.
            lots = [(int(lot["key"][0] % ranges), lot.tobytes()) for lot in np.array_split(settled, 1 + len(settled) // 50_000) if len(lot)]
            return pa.RecordBatch.from_arrays([
                pa.array([r for r, _ in packed + lots], pa.int32()), pa.array([True] * len(packed) + [False] * len(lots)),
                pa.array([b for _, b in packed + lots], pa.binary())], names=["range", "sorted", "run"])

        for batch in batches:
            for _, key, text, *rest in zip(*batch.columns):
                data = text.as_py().encode()
                first, second, start, more = strings(data, *[np.array([[r["start"], r["more"]] for r in x.as_py()]) for x in rest])
                entry = np.zeros(len(start), _ENTRY)
                entry["key"], entry["start"], entry["more"] = key.as_py(), start, more
                symbols.append(np.stack([first, second], axis=1))
                entries.append(entry)
                # A string takes more memory than a byte of text, and there may be one for each byte.
                size += max(len(data), 8 * len(start))
                if size >= RUN_BYTES:
                    yield send()
                    symbols, entries, size = [], [], 0
        if symbols:
            yield send()

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, current = [], None
        for batch in batches:
            for at, is_sorted, run in zip(*batch.columns):
                if not is_sorted.as_py():
                    yield _rows(np.frombuffer(run.as_py(), _ENTRY))
                    continue
                if at.as_py() != current and held:
                    merged = merge(held)
                    yield _rows(merged[merged["shared"] >= least])
                    held = []
                current = at.as_py()
                held.append(run.as_py())
        if held:
            merged = merge(held)
            yield _rows(merged[merged["shared"] >= least])

    packed = texts.mapInArrow(make_runs, "range int, sorted boolean, run binary")
    return packed.repartition("range").sortWithinPartitions("range").mapInArrow(merge_runs, _FOUND)


def _covered(size: int, starts: list[dict]) -> np.ndarray:
    """Edges, in turn start and end, of the bytes in windows that start in the given ranges."""
    change = np.zeros(size + 1, np.int32)
    begin, more = (np.array([s[n] for s in starts], np.int64) for n in ("start", "more"))
    np.add.at(change, begin, 1)
    np.add.at(change, begin + more + LENGTH, -1)
    inside = np.cumsum(change) > 0
    return np.flatnonzero(np.diff(inside, prepend=False))


def remove_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """What stays of every text when repeated strings of 200 UTF-8 bytes are gone.

    Returns for each row ``id``, ``n_bytes``, ``spans`` (removed byte ranges,
    merged, end excluded) and ``kept`` (the other bytes, joined; a cut may fall
    inside a character).  Every copy goes, in the same text too, and matches
    never cross texts.  Null counts as empty.  Rows that repeat an id are texts
    of their own.
    """
    docs = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("id", "text"))
    long = docs.where(F.octet_length("text") >= LENGTH)
    size = long.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # An anchor serves half its length in windows on average.
    groups = materialize(_sorted_neighbours(long.select("id", "key", "text"), _grouped, 1, 2 * size // ANCHOR), "repeated-anchors")
    # Windows of an anchor whose surroundings differ are compared one by one, also
    # with those of surroundings that repeat as a whole.
    whole, edges = groups.where("shared >= 2"), groups.where("shared != 2")
    windows = edges.agg(F.sum(F.col("more") + 1)).first()[0] or 0
    edges = edges.groupBy("key").agg(F.collect_set(F.struct("start", "more")).alias("ranges"))
    # The same columns as in the last join, so that the texts are exchanged once for both.
    single = _sorted_neighbours(docs.join(edges, "key").select("id", "key", "text", "ranges"), _single, 2, windows)
    starts = whole.unionByName(single).groupBy("key").agg(F.collect_set(F.struct("start", "more")).alias("starts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, 1000):
                part = batch.slice(offset, 1000)
                sizes, spans, kept = [], [], []
                for value, found in zip(part.column(1), part.column(2)):
                    data, found = value.as_py().encode(), found.as_py()
                    edge = _covered(len(data), found).tolist() if found else []
                    sizes.append(len(data))
                    spans.append([{"start": a, "end": b} for a, b in zip(edge[::2], edge[1::2])])
                    kept.append(b"".join(data[a:b] for a, b in zip([0, *edge[1::2]], [*edge[::2], len(data)])))
                span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span),
                                                  pa.array(kept, pa.binary())], names=["id", "n_bytes", "spans", "kept"])

    kind = docs.schema["id"].dataType.simpleString()
    return (docs.join(starts, "key", "left").select("id", "text", "starts")
            .mapInArrow(cut, f"id {kind}, n_bytes long, spans array<struct<start:int,end:int>>, kept binary")
            .withColumnRenamed("id", id))
