"""A full-text index of word numbers: suffix array, wavelet ranks, backward search."""

from __future__ import annotations

import numpy as np

#: Every so many text positions keep their suffix position in the index.
SAMPLE_RATE = 8


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes of ``text`` (numbers under 65536) in sorted order.

    The first sort looks at four symbols at once.  Then the order by ``h``
    symbols gives that by ``2 h``, and only suffixes that still tie are sorted.
    """
    n = len(text)
    wide = np.concatenate([text.astype(np.uint64) + np.uint64(1), np.zeros(4, np.uint64)])
    key = (wide[:n] << np.uint64(48)) | (wide[1:n + 1] << np.uint64(32)) | (wide[2:n + 2] << np.uint64(16)) | wide[3:n + 3]
    order = np.argsort(key)
    key = key[order]
    first = np.ones(n + 1, bool)
    first[1:n] = key[1:] != key[:-1]
    rank = np.zeros(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(first[:n], np.arange(n), 0))
    h = 4
    while True:
        slots = np.flatnonzero(~(first[:-1] & first[1:]))
        if not len(slots):
            return order
        tied = order[slots]
        after = np.where(tied + h < n, rank[np.minimum(tied + h, n - 1)] + 1, 0)
        key = (rank[tied] << 32) | after
        by = np.argsort(key)
        key, tied = key[by], tied[by]
        order[slots] = tied
        new = np.ones(len(slots), bool)
        new[1:] = key[1:] != key[:-1]
        first[slots] = new
        rank[tied] = np.maximum.accumulate(np.where(new, slots, 0))
        h *= 2


class WaveletRanks:
    """Counts of a symbol in a prefix of a sequence, by one bit of the symbols at a time."""

    def __init__(self, symbols: np.ndarray):
        self.bits = max(1, int(symbols.max(initial=0)).bit_length())
        self.zeros: list[np.ndarray] = []
        for bit in reversed(range(self.bits)):
            ones = (symbols >> bit) & 1 == 1
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(~ones, out=before[1:])
            self.zeros.append(before)
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often each ``symbol`` is among the first ``end`` of the sequence."""
        start = np.zeros_like(end)
        for before, bit in zip(self.zeros, reversed(range(self.bits))):
            one = (symbol >> bit) & 1 == 1
            start, end = (np.where(one, before[-1] + x - before[x], before[x]) for x in (start, end))
        return end - start


class FMIndex:
    """Finds all occurrences of short phrases in one text of numbers from 0 to 65534."""

    def __init__(self, text: np.ndarray):
        # The last symbol, smaller than all others, makes the text end before it begins again.
        text = np.concatenate([text.astype(np.int64) + 1, [0]])
        suffixes = suffix_array(text)
        self.last = text[suffixes - 1]
        self.ranks = WaveletRanks(self.last)
        counts = np.bincount(text)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        sampled = suffixes % SAMPLE_RATE == 0
        self.samples_before = np.concatenate([[0], np.cumsum(sampled, dtype=np.int32)])
        self.samples = suffixes[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one row of each phrase, a matrix row, by backward search."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last), np.int64)
        alive = np.arange(len(phrases))
        for column in reversed(range(phrases.shape[1])):
            symbol = phrases[alive, column].astype(np.int64) + 1
            known = symbol < len(self.before) - 1
            high[alive[~known]] = low[alive[~known]]
            alive, symbol = alive[known], symbol[known]
            for edge in (low, high):
                edge[alive] = self.before[symbol] + self.ranks.rank(symbol, edge[alive])
            alive = alive[high[alive] > low[alive]]
        return low, np.maximum(high, low)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of index rows: step back through the text to the next sampled one."""
        at, steps, out = rows.copy(), 0, np.zeros(len(rows), np.int64)
        todo = np.arange(len(rows))
        while len(todo):
            here = self.samples_before[at]
            found = self.samples_before[at + 1] > here
            out[todo[found]] = self.samples[here[found]] + steps
            todo, at = todo[~found], at[~found]
            symbol = self.last[at]
            at = self.before[symbol] + self.ranks.rank(symbol, at)
            steps += 1
        return out
