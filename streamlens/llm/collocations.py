"""Phrases whose words belong together.

A phrase cannot occur more often than its parts.  Phrases are therefore
counted by length, words first, and a longer phrase only where the two phrases
one word shorter that it begins and ends with are frequent themselves.  Most
runs of words in a text are rare, so most are never shuffled.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import materialize

#: Characters that end a piece.
BREAKS = ".,;:!?\n\x0b\x0c\r"

#: Scores are parts of this.
SCALE = 1_000_000

#: Frequent phrases are marked in a table of so many bits, a power of two, which bounds its size.
MARKS = 1 << 26


def windows(docs: DataFrame, longest: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """One row per word: ``lang``, the word ``w1`` and the words ``w2`` ... that follow it in its piece, or nulls."""
    folded = F.translate(F.col(text), string.ascii_uppercase + BREAKS + "\t",
                         string.ascii_lowercase + "\n" * len(BREAKS) + " ")
    pieces = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.explode(F.split(folded, "\n")).alias("piece"))
    words = pieces.select("lang", F.array_remove(F.split("piece", " "), "").alias("words"))
    leads = [F.slice("words", i, F.size("words")).alias(f"w{i}") for i in range(1, longest + 1)]
    return words.select("lang", *leads).select("lang", F.inline(F.arrays_zip(*[f"w{i}" for i in range(1, longest + 1)])))


def _mark(words: Sequence[str | Column]) -> Column:
    """The bit that stands for some words of a language; different words may share one."""
    return F.xxhash64("lang", *words).bitwiseAND(F.lit(MARKS - 1))


def with_frequent_parts(rows: DataFrame, names: Sequence[str], shorter: DataFrame) -> DataFrame:
    """Rows whose words ``names``, without the last and without the first, are phrases in ``shorter``.

    Two phrases can share a bit, so a few other rows pass too: only counting tells.
    """
    words = F.split("phrase", " ")
    cells = shorter.select(_mark([F.get(words, i) for i in range(len(names) - 1)]).alias("mark")).groupBy(
        F.shiftright("mark", 6).alias("cell")).agg(F.bit_or(F.expr("shiftleft(1L, cast(mark & 63 AS int))")).alias("bits"))
    bit = F.getbit(cells["bits"], F.col("mark").bitwiseAND(F.lit(63)).cast("int"))
    for part in (names[:-1], names[1:]):
        rows = rows.withColumn("mark", _mark(part)).join(
            F.broadcast(cells), (F.shiftright("mark", 6) == cells["cell"]) & (bit == 1), "left_semi").drop("mark")
    return rows


def phrase_counts(docs: DataFrame, longest: int, least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang, words, phrase, f`` of all phrases of up to ``longest`` words that occur ``least`` times.

    A row with 0 ``words`` and an empty phrase holds the number of words of the
    language.  The texts are read once for every length.
    """
    words = materialize(windows(docs, 1, text, lang).groupBy("lang", F.col("w1").alias("phrase")).agg(
        F.count(F.lit(1)).alias("f")), "words")
    found = words.groupBy("lang").agg(F.sum("f").alias("f")).select("lang", F.lit(0).alias("words"), F.lit("").alias("phrase"), "f")
    frequent = words.where(F.col("f") >= least)
    for n in range(2, longest + 1):
        found = found.unionByName(frequent.withColumn("words", F.lit(n - 1)))
        names = [f"w{i}" for i in range(1, n + 1)]
        rows = with_frequent_parts(windows(docs, n, text, lang).where(F.col(names[-1]).isNotNull()), names, frequent)
        frequent = materialize(rows.groupBy("lang", F.concat_ws(" ", *names).alias("phrase")).agg(
            F.count(F.lit(1)).alias("f")).where(F.col("f") >= least), "phrases")
    return found.unionByName(frequent.withColumn("words", F.lit(longest)))


def _part(start: int | Column, words: int | Column) -> Column:
    """The ``words`` words of a phrase after its first ``start`` ones."""
    return F.call_function("substring_index", F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.lit(start) + words),
                           F.lit(" "), -F.lit(words))


def mine(docs: DataFrame, longest: int = 3, least: int = 10, covered_percent: int = 50, top: int = 2000,
         text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of every language whose words occur together more than apart.

    Texts are lower-cased in A-Z and split into pieces at ``.,;:!?`` and line
    ends, and pieces into words at spaces and tabs.  A phrase of 2 to
    ``longest`` words counts if it occurs ``least`` times, as ``a``.  Cut in
    two, its parts occur ``l`` and ``r`` times; it scores ``a * a / (l * r)``
    in millionths, at the cut with the lowest score (the first of equal ones).
    A phrase does not count if one longer phrase holds ``covered_percent`` or
    more of its occurrences.

    Returns ``lang, rank, phrase, a, l, r, n, score``, where ``n`` is the
    number of words of the language.  Equal scores rank by ``a``, then by the
    phrase's bytes.  Null texts are empty, a null language is ``und``; other
    columns are not read, and no documents give no rows.
    """
    counts = phrase_counts(docs, longest, least, text, lang)
    phrases = counts.where("words >= 2").withColumnRenamed("f", "a")
    if longest > 2:
        inside = F.array(*[F.when((F.col("words") > size) & (F.col("words") >= start + size), _part(start, size))
                           for size in range(2, longest) for start in range(longest - size + 1)])
        longer = (phrases.select("lang", "a", F.explode(inside).alias("phrase")).where("phrase IS NOT NULL")
                  .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
        phrases = phrases.join(longer, ["lang", "phrase"], "left").where(
            F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered_percent))
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(0, F.col("cut")).alias("first"),
                       _part(F.col("cut"), F.col("words") - F.col("cut")).alias("rest"))
    parts = counts.where((F.col("words") > 0) & (F.col("words") < longest))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"])
    # Decimals: the products pass 64 bits.
    wide = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    cuts = cuts.withColumns({"over": wide["a"] * wide["a"] * SCALE, "under": wide["l"] * wide["r"]})
    lowest = cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(F.expr("over div under").alias("score"), "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.desc("at.score"), F.desc("a"), "phrase")
    best = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    sizes = counts.where("words = 0").select("lang", F.col("f").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score")
