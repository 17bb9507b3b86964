"""The operators over the tables of a data folder, with production settings.

Each function takes ``(spark, data_dir)``, covers whole tables and returns
identifiers with figures or digests of what the operator made.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import (ann, collocations, decontaminate, divergence, html, maxproduct, mixing, neardup, quality,
                            substrings, surrogates, tokenfile, warc)
from streamlens.session import scratch_path
from streamlens.sources.tables import read_table

#: Documents below this probability of being good are rejected.
QUALITY_THRESHOLD = 0.3
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

#: Capture time that the archives state; the pages have none of their own.
CRAWL_DATE = "2025-06-02T00:00:00Z"

#: Key of the surrogates for these tables; a corpus with real people in it needs a secret one.
SURROGATE_KEY = "streamlens"

#: Target shares of the corpus by text form, language and source; sources weigh alike.
MIX_LEVELS = ("domain", "lang", "source")
MIX_WEIGHTS = ({"prose": 0.95, "table": 0.05}, {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, {})


def domain() -> Column:
    """Form of a text: ``table`` if cells between bars abound, else ``prose``."""
    bars = F.length("text") - F.length(F.replace(F.col("text"), F.lit(" | "), F.lit("  ")))
    return F.when(bars * 40 > F.length("text"), F.lit("table")).otherwise(F.lit("prose"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return ann.search(vectors, vectors.where("vec_id % 20 = 0"), 20)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, as read back from the archives that were written."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    manifest = warc.write(pages, scratch_path(spark, "archives"), CRAWL_DATE)
    return warc.read(manifest).where("last").select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = html.main_text(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by surrogates."""
    return surrogates.replace(read_table(spark, data_dir, "documents", ["doc_id", "text"]), SURROGATE_KEY)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when strings of 200 bytes that occur elsewhere are gone."""
    cut = substrings.remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def _held_out(key: str = "doc_id") -> Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def quality_score(spark: SparkSession, data_dir: str) -> Column:
    """Score of a text by the classifier learned from labelled documents outside the held-out fifth.

    Where there are too few labels to learn from, every text scores 0.5.
    """
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"]).where(~_held_out() & F.col("quality").isNotNull())
    texts = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    try:
        return quality.score(quality.train(labels.join(texts, "doc_id"), label="quality"))
    except quality.TooFewLabels:
        return F.lit(0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, and the decision on it."""
    scored = read_table(spark, data_dir, "documents", ["doc_id", "text"]).select(
        "doc_id", _held_out().alias("held_out"), quality_score(spark, data_dir).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, named by its smallest id."""
    return neardup.classes(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with benchmark items, in windows of ten words."""
    found = decontaminate.find(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                               read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    return found.select(
        "doc_id", "leak.n_words", "leak.n_hit", F.size("leak.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leak.items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("leak.n_hit") > 0).alias("contaminated"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and epochs that fill a budget as large as the corpus at the target shares."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"]).select(
        "doc_id", domain().alias("domain"), "lang", "source", mixing.estimated_tokens().alias("n_tokens"))
    return mixing.mix(docs, MIX_LEVELS, MIX_WEIGHTS, "n_tokens")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of two or three words that hold together best in every language."""
    return collocations.mine(read_table(spark, data_dir, "documents", ["text", "lang"]))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of every language lie apart, and the 200 terms that mark each source most."""
    return divergence.audit(read_table(spark, data_dir, "documents", ["text", "lang", "source"]))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 largest products of every 20th vector, in whole 64ths of each component."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]).where(
        F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return maxproduct.search(whole, whole.where("vec_id % 20 = 0"), 20)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from the token table."""
    return _written_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def _written_tokens(docs: DataFrame) -> DataFrame:
    path = scratch_path(docs.sparkSession, "token-table")
    tokenfile.write(docs, path, tokenizer_path(), END_OF_DOCUMENT)
    return tokenfile.read(docs.sparkSession, path).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


# The stages of the corpus pipeline: each takes the documents that the one before it kept.

def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return docs.where(quality_score(spark, data_dir) >= QUALITY_THRESHOLD)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return neardup.keep_one(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no window of ten words with a benchmark item."""
    found = decontaminate.find(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]), output="__leak")
    return found.where("__leak.n_hit = 0").drop("__leak")


def keep_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents at the target shares; one that more epochs take comes more than once."""
    sized = docs.withColumns({"__domain": domain(), "__size": mixing.estimated_tokens()})
    return mixing.mix(sized, ("__domain", *MIX_LEVELS[1:]), MIX_WEIGHTS, "__size").select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as a token table; returns what it holds of each."""
    return _written_tokens(docs)
