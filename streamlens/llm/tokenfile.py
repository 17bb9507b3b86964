"""Token ids in Huffman-coded blocks.

Texts become token ids; counts over all documents give one canonical Huffman
code, whose longest word is limited so that a single table decodes it.  Blocks
of whole documents, in ascending order of their ids, are rows of a Parquet
table; each can be read without any other.  A block keeps the bit offset of
every 256th token, and a reader decodes from all those checkpoints at once.

The table has a row for each block: ``part`` and ``first`` (tokens of the part
before the block), ``doc_ids`` and ``sizes`` (tokens of each document),
``checkpoints`` and ``payload``.  The code lengths lie beside it.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.session import discard, materialize

#: A block ends with the document that fills it up to so many tokens.
BLOCK_TOKENS = 65_536
CHECKPOINT = 256
#: About so many bytes of text are encoded at once.
TEXT_BYTES = 8 << 20
#: Bits of the longest code word; 2 to this power bounds the ids in use.
LONGEST = 16

_PUNCTUATION = re.escape(string.punctuation)


class _Encoder(dict):
    """Ids of the pieces of a text between spaces, as bytes; pieces met lately are remembered.

    The tokenizer must drop white space, so that a text's ids are those of its
    pieces one after the other.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.id_type = "<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self.older: dict[str, bytes] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # Rules of this tokenizer that let a new piece use the ids of a known one.
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.folds = normalizer is not None and normalizer.normalize_str("Az") == "az"
        self.parts = splitter is not None and len(splitter.pre_tokenize_str("a.")) == 2
        self.model, self.spelling = self.tokenizer.model, self._spelling()
        #: Finds punctuation after a letter that the model can spell; without such letters, nothing.
        letters = "".join(map(chr, self.spelling)) if self.parts else ""
        self.ending = f"[{letters}][{_PUNCTUATION}]+$" if letters else "$^."

    def _spelling(self) -> dict[int, str]:
        """How the model spells letters, if any word of them is a single part spelled letter by letter.

        Such words need neither normalizing nor splitting.  Other characters become a null.
        """
        def parts(text: str) -> list[str]:
            if self.tokenizer.normalizer is not None:
                text = self.tokenizer.normalizer.normalize_str(text)
            return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

        spelling = defaultdict(lambda: "\0")
        if self.tokenizer.pre_tokenizer is not None and not any(token.isalpha() for token in self.special):
            # Latin letters: none of them joins its neighbours when it is normalized.
            found = {c: parts(c) for c in map(chr, range(0x250)) if c.isalpha()}
            found = {c: part[0] for c, part in found.items() if len(part) == 1}
            if parts("".join(found)) == ["".join(found.values())]:
                spelling.update({ord(c): part for c, part in found.items()})
        return spelling

    def __missing__(self, piece: str) -> bytes:
        if len(self) > 400_000:
            self.older = dict(self)
            self.clear()
        value = self.older.get(piece)
        if value is None:
            spelled = piece.translate(self.spelling)
            if "\0" not in spelled:
                value = self._bytes([token.id for token in self.model.tokenize(spelled)])
            else:
                value = self._known(piece)
        if value is None:
            value = self._bytes(self.tokenizer.encode(piece, add_special_tokens=False).ids)
        self[piece] = value
        return value

    def _bytes(self, ids: list[int]) -> bytes:
        return array("H" if self.id_type == "<u2" else "I", ids).tobytes()

    def _known(self, piece: str) -> bytes | None:
        """Ids by way of the lower-case form, or of a word and the punctuation after it."""
        lower = piece.lower() if self.folds and piece.isascii() else piece
        if any(token in lower for token in self.special):
            return None
        if lower != piece:
            return self[lower]
        word = piece.rstrip(string.punctuation)
        if self.parts and word and word != piece and self._ends_in_letter(word):
            return self[word] + self[piece[len(word):]]
        return None

    def _ends_in_letter(self, word: str) -> bool:
        """Whether punctuation after ``word`` stays apart: some letters end in a mark once they are normalized."""
        if word[-1].isascii() or self.tokenizer.normalizer is None:
            return word[-1].isalpha()
        return self.tokenizer.normalizer.normalize_str(word)[-1:].isalpha()

    def _halves(self, pieces: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Each piece in two parts with ids of their own: a word, and the punctuation after it or nothing.

        ASCII words come in lower case if the tokenizer folds them.
        """
        lower = pc.if_else(pc.string_is_ascii(pieces), pc.ascii_lower(pieces), pieces) if self.folds else pieces
        apart = pc.match_substring_regex(lower, self.ending)
        for token in self.special:
            found = pc.match_substring(lower, token)
            lower, apart = pc.if_else(found, pieces, lower), pc.and_not(apart, found)
        words = pc.if_else(apart, pc.ascii_rtrim(lower, string.punctuation), lower)
        return words, pc.if_else(apart, pc.replace_substring_regex(lower, f"^.*[^{_PUNCTUATION}]", ""), "")

    def encode_all(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and where each text's ids end.

        A word is looked up once, however often the texts have it.
        """
        pieces = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        coded = pieces.flatten().dictionary_encode()
        halves = pa.concat_arrays(self._halves(coded.dictionary)).dictionary_encode()
        found = [self[word] for word in halves.dictionary.to_numpy(zero_copy_only=False)]
        ids = np.frombuffer(b"".join(found), self.id_type)
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // ids.itemsize)
        ids, ends = _take(ids, ends, halves.indices.to_numpy().reshape(2, -1).T.reshape(-1))
        ids, ends = _take(ids, ends[1::2], coded.indices.to_numpy())
        return ids, ends[np.cumsum(pc.list_value_length(pieces).to_numpy()) - 1]

    def encode(self, text: str | None) -> bytes:
        return self.encode_all(pa.array([text], pa.string()))[0].tobytes()


def _take(ids: np.ndarray, ends: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen runs of ``ids`` one after the other, and their ends; run ``i`` stops before ``ends[i]``."""
    sizes = np.diff(ends, prepend=0)[runs]
    after = np.cumsum(sizes)
    return ids[np.repeat(ends[runs] - after, sizes) + np.arange(after[-1])], after


@lru_cache(maxsize=1)
def _encoder(path: str) -> _Encoder:
    """A Python worker keeps its encoder, and the pieces it knows, from task to task."""
    return _Encoder(path)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``(id, ids)``: token ids of each whole text and ``end_id``, as little-endian numbers.

    They have 16 bits if the vocabulary allows it, else 32.  ``tokenizer`` is
    the path of a tokenizers file on every executor.  A null text has only the
    end id.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            rows = max(1, batch.num_rows * TEXT_BYTES // max(1, batch.nbytes))
            for start in range(0, batch.num_rows, rows):
                keys, texts = batch.slice(start, rows).columns
                ids, ends = encoder.encode_all(texts)
                ids = np.insert(ids, ends, end_id)
                offsets = np.append(0, ends + np.arange(1, len(ends) + 1)) * ids.itemsize
                buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(ids)]
                yield pa.RecordBatch.from_arrays([keys, pa.Array.from_buffers(pa.binary(), len(ends), buffers)],
                                                 names=["id", "ids"])

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text)).mapInArrow(encode, "id long, ids binary")


def count_ids(tokens: DataFrame, id_type: str) -> DataFrame:
    """Occurrences ``(token, n)`` of every id; each task counts before anything is sent."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                ids = b"".join(batch.column(0).slice(start, 500).to_pylist())
                found = np.bincount(np.frombuffer(ids, id_type), minlength=len(total))
                found[:len(total)] += total
                total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())],
                                         names=["token", "n"])

    counted = tokens.select("ids").mapInArrow(count, "token long, n long")
    return counted.groupBy("token").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Best code lengths up to ``longest`` bits for positive counts, by merging packages.

    Each round pairs up the cheapest symbols and packages of the round before.
    Going back through the rounds, a symbol's code has as many bits as rounds
    whose chosen front part includes it.
    """
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} ids do not fit code words of {longest} bits")
    if n < 2:
        return np.ones(n, np.int64)
    by = np.argsort(counts, kind="stable")
    symbols, row, singles = counts[by], np.zeros(0, np.int64), []
    for _ in range(longest):
        merged = np.concatenate([symbols, row[:len(row) // 2 * 2].reshape(-1, 2).sum(axis=1)])
        order = np.argsort(merged, kind="stable")
        row = merged[order]
        singles.append(order < n)
    lengths, chosen = np.zeros(n, np.int64), 2 * n - 2
    for single in reversed(singles):
        used = int(single[:chosen].sum())
        lengths[:used] += 1
        chosen = 2 * (chosen - used)
    out = np.zeros(n, np.int64)
    out[by] = lengths
    return out


class Code:
    """Canonical code: words in order of length, then of id, follow each other."""

    def __init__(self, tokens: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((tokens, lengths))
        tokens, lengths = tokens[order], lengths[order]
        span = 1 << (LONGEST - lengths)
        #: By id: the code word, moved up to LONGEST bits, and its length.
        self.word = np.zeros(int(tokens.max(initial=0)) + 1, np.uint64)
        self.bits = np.zeros(len(self.word), np.int64)
        self.word[tokens] = np.cumsum(span) - span
        self.bits[tokens] = lengths
        #: By the next LONGEST bits: the id and the length of its code word.
        self.token = np.zeros(1 << LONGEST, np.uint32)
        self.skip = np.ones(1 << LONGEST, np.int64)
        self.token[:span.sum()] = np.repeat(tokens, span)
        self.skip[:span.sum()] = np.repeat(lengths, span)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed code words and the bit offsets of every ``CHECKPOINT``-th one."""
        bits = self.bits[ids]
        start = np.cumsum(bits) - bits
        # A word lies in at most two neighbouring 32-bit cells.
        placed = self.word[ids] << (np.uint64(64 - LONGEST) - (start & 31).astype(np.uint64))
        cells = np.zeros(int(start[-1] >> 5) + 3, np.uint64)
        first = np.flatnonzero(np.diff(start >> 5, prepend=-1))
        at = start[first] >> 5
        cells[at] += np.add.reduceat(placed >> np.uint64(32), first)
        cells[at + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
        return cells.astype(">u4").tobytes(), start[::CHECKPOINT]

    def decode(self, blocks: list[tuple[bytes, np.ndarray, int]]) -> list[np.ndarray]:
        """Ids of blocks given as payload, checkpoints and number of tokens."""
        sizes = [len(payload) for payload, _, _ in blocks]
        data = np.frombuffer(b"".join(p for p, _, _ in blocks) + bytes(8), np.uint8).astype(np.uint32)
        window = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
        base = np.cumsum([0, *sizes[:-1]]) * 8
        at = np.concatenate([offset + points for offset, (_, points, _) in zip(base, blocks)])
        out = np.zeros((len(at), CHECKPOINT), np.uint32)
        end = len(window) * 8 - 1
        for i in range(CHECKPOINT):
            at = np.minimum(at, end)
            following = (window[at >> 3] >> (8 - (at & 7)).astype(np.uint32)) & 0xFFFF
            out[:, i] = self.token[following]
            at = at + self.skip[following]
        lanes = np.cumsum([0, *(len(points) for _, points, _ in blocks)])
        return [out[a:b].reshape(-1)[:n] for a, b, (_, _, n) in zip(lanes, lanes[1:], blocks)]


_BLOCKS = ("part int, first long, doc_ids array<long>, sizes array<long>, checkpoints array<long>, payload binary")
_BLOCKS_ARROW = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                           ("sizes", pa.list_(pa.int64())), ("checkpoints", pa.list_(pa.int64())),
                           ("payload", pa.binary())])


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int, id: str = "doc_id", text: str = "text") -> None:
    """Write the token ids of all texts under ``path``, in ascending order of ``id``, null first.

    Rows that repeat an id follow each other in the order of their ids' bytes.
    """
    spark = docs.sparkSession
    tokens = materialize(tokenize(docs, tokenizer, end_id, id, text), "tokens")
    id_type = _encoder(tokenizer).id_type
    width = np.dtype(id_type).itemsize
    counts = np.array(count_ids(tokens, id_type).collect(), np.int64).reshape(-1, 2)  # as many rows as the vocabulary at most
    lengths = code_lengths(counts[:, 1])
    code = spark.sparkContext.broadcast(Code(counts[:, 0], lengths))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, first, held, size = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), id_type)
            payload, points = code.value.encode(ids)
            row = {"part": part, "first": first, "doc_ids": [k for k, _ in held], "payload": payload,
                   "sizes": [len(x) // width for _, x in held], "checkpoints": points.tolist()}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCKS_ARROW)

        for batch in batches:
            for key, ids in zip(*batch.columns):
                held.append((key.as_py(), ids.as_py()))
                size += len(held[-1][1]) // width
                if size >= BLOCK_TOKENS:
                    yield block()
                    first, held, size = first + size, [], 0
        if held:
            yield block()

    ordered = tokens.repartitionByRange(F.asc_nulls_first("id")).sortWithinPartitions(F.asc_nulls_first("id"), "ids")
    ordered.mapInArrow(pack, _BLOCKS).write.parquet(os.path.join(path, "blocks"))
    (spark.createDataFrame(zip(counts[:, 0].tolist(), lengths.tolist()), "token long, bits long")
     .coalesce(1).write.parquet(os.path.join(path, "code")))
    discard(tokens)


def read(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a token table: ``id``, ``start`` (tokens of all documents before it) and ``ids`` (little-endian, 32 bits each)."""
    blocks = spark.read.schema(_BLOCKS).parquet(os.path.join(path, "blocks"))
    lengths = np.array(spark.read.parquet(os.path.join(path, "code")).select("token", "bits").collect(), np.int64)
    code = spark.sparkContext.broadcast(Code(*lengths.reshape(-1, 2).T))
    tokens = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    parts = blocks.groupBy("part").agg(F.max(F.col("first") + tokens).alias("n"))
    # One row for each task that wrote.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 16):
                rows = batch.slice(start, 16).to_pylist()
                decoded = code.value.decode([(r["payload"], np.array(r["checkpoints"], np.int64), sum(r["sizes"]))
                                             for r in rows])
                for row, ids in zip(rows, decoded):
                    ends = np.cumsum(row["sizes"])
                    begins = ends - row["sizes"]
                    data = ids.astype("<u4").tobytes()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["first"] + row["before"]),
                         pa.array([data[4 * a:4 * b] for a, b in zip(begins, ends)], pa.binary())],
                        names=["id", "start", "ids"])

    joined = blocks.join(F.broadcast(parts), "part").select("first", "before", "doc_ids", "sizes", "checkpoints", "payload")
    return joined.mapInArrow(unpack, "id long, start long, ids binary")
