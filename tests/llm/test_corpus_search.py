"""Phrases, source differences and largest products against plain Python versions.

All texts and vectors are invented for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from streamlens.llm import collocations, divergence, maxproduct, queries

ODD_TEXTS = [None, "", " \n ", "!!!", "one", "é" * 50, "A\tb  c", "x\x00y z\r\nz", ". , ;"]


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def corpus(seed: int, rows: int) -> list[tuple]:
    """Texts with skewed words, repeated rows, null columns and one long text."""
    rng = random.Random(seed)
    words = ["the", "New", "york", "city", "of", "état", "straße", "x1", "-", "汉字"] + [f"w{i}" for i in range(30)]

    def text(n):
        return "".join(words[min(int(rng.expovariate(0.25)), 39)] + rng.choice([" ", " ", " ", "  ", ", ", "\t", ".\n"]) for _ in range(n))

    out = [(i, text(rng.randrange(40)), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "", None])) for i in range(rows)]
    out += [(rows + i, t, "en", "a") for i, t in enumerate(ODD_TEXTS)]
    out += [(900, text(3000), "en", "b"), (901, "new york city " * 30, "fr", "b"), (902, "new york city " * 30, "fr", "b"),
            (903, None, "it", "alone"), (904, "solo", "it", "other")]
    return out + out[:5]


SCHEMA = "doc_id long, text string, lang string, source string, words long, f long, n long, total long, p int, rank int"


def frame(spark, rows):
    """The documents, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, 1, 1, 1, 1, 1, 1) for r in rows], SCHEMA).repartition(5)


def plain_phrases(rows, longest, least, covered, top):
    f, n = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                f[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = defaultdict(int)
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    inside[p[i:i + size]] = max(inside[p[i:i + size]], a)
        scored = []
        for p, a in found.items():
            if 100 * inside[p] < covered * a:
                score, k = min((10**6 * a * a // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, p.decode(), -a, left, right, n[lang], -score


@pytest.mark.parametrize("longest,least,top", [(3, 10, 2000), (4, 3, 25), (2, 2, 2000)])
def test_phrases_equal_plain_counts(spark, longest, least, top):
    rows = corpus(1, 150)
    found = collocations.mine(frame(spark, rows), longest, least, 50, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = sorted(plain_phrases(rows, longest, least, 50, top))
    assert len(expected) > 20 and sorted(map(tuple, found.collect())) == expected


def test_phrases_that_share_a_mark_are_counted_apart(spark, monkeypatch):
    monkeypatch.setattr(collocations, "MARKS", 64)
    rows = corpus(2, 60)
    assert sorted(map(tuple, collocations.mine(frame(spark, rows)).collect())) == sorted(plain_phrases(rows, 3, 10, 50, 2000))


def test_only_windows_with_frequent_parts_are_counted(spark):
    """Words that occur once, as most do, must not multiply the phrases to be counted."""
    docs = spark.createDataFrame([(" ".join(f"r{i}x{j} new york" for j in range(50)), "en") for i in range(40)], "text string, lang string")
    shorter = spark.createDataFrame([("en", "new"), ("en", "york")], "lang string, phrase string")
    found = collocations.with_frequent_parts(collocations.windows(docs, 2), ["w1", "w2"], shorter)
    assert found.where("w1 = 'new' AND w2 = 'york'").count() == 2000 and found.count() < 2010


def plain_audit(rows, least, top):
    docs, by_group, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        words = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lower(text))
        groups.add((lang or "", source or ""))
        docs[lang or ""].update(set(words))
        by_group[lang or "", source or ""].update(words)
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least]
        own = [s for of, s in groups if of == lang]
        whole = sum((by_group[lang, s] for s in own), Counter())

        def p(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}

        mine, all_sources = p(by_group[lang, source]), p(whole)
        pairs = []
        for other in own:
            if other != source:
                q = p(by_group[lang, other])
                pairs.append((-sum((mine[t] - q[t])**2 // q[t] for t in kept), other.encode()))
        terms = [(-((mine[t] - all_sources[t])**2 // all_sources[t]), t.encode()) for t in kept
                 if by_group[lang, source][t] and mine[t] > all_sources[t]]
        for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
            yield from ((lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1))


@pytest.mark.parametrize("top,held", [(200, 50_000), (4, 3)])
def test_audit_equals_plain_distances(spark, monkeypatch, top, held):
    monkeypatch.setattr(divergence, "HELD_ROWS", held)
    rows = corpus(2, 200)
    found = divergence.audit(frame(spark, rows), 3, top)
    expected = sorted(plain_audit(rows, 3, top))
    assert {"pair", "term"} == {r[2] for r in expected} and sorted(map(tuple, found.collect())) == expected


def test_skyband_keeps_terms_that_few_others_dominate(spark):
    rng = random.Random(5)
    rows = [("en", rng.choice("ab"), f"t{i}", rng.randrange(1, 12), rng.randrange(12, 40)) for i in range(400)]
    table = spark.createDataFrame(rows, "lang string, source string, term string, n long, lang_n long").coalesce(1)
    for k in (1, 5):
        expected = [r for r in rows if sum(o[1] == r[1] and o[3] >= r[3] and o[4] <= r[4] and o[2] < r[2] for o in rows) < k]
        assert sorted(map(tuple, divergence.skyband(table, k).collect())) == sorted(expected)


def test_probabilities_are_exact_beyond_64_bits():
    count, total = 7 * 10**14 + 3, 9 * 10**14 + 1
    assert divergence._probability(np.array([count]), np.array([total])).tolist() == [1 + 10**9 * count // total]


def plain_products(vectors, asked, k):
    for query, q in asked.items():
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors.items() if i != query)
        yield from ((query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1))


def integers(kind, rng, n=700):
    if kind == "small":  # many ties and copies, and zero vectors
        return {i: rng.integers(-1, 2, 5).tolist() for i in range(n)}
    if kind == "clustered":  # near neighbours: single coordinates decide
        centres = rng.normal(0, 1, (20, 16))
        x = centres[rng.integers(0, 20, n)] + rng.normal(0, 0.05, (n, 16))
        return {i: np.floor(64 * v / np.linalg.norm(v)).astype(int).tolist() for i, v in enumerate(x)}
    if kind == "lengths":
        return {i: (rng.normal(0, 1, 8) * 10.0 ** rng.uniform(0, 4)).astype(int).tolist() for i in range(n)}
    if kind == "negative":
        return {i: (rng.integers(1, 50, 4) * (1 if i % 20 else -1)).tolist() for i in range(n)}
    return {i: rng.integers(-2**29, 2**29, 6).tolist() for i in range(n)}  # sums that doubles do not hold


@pytest.mark.parametrize("kind", ["small", "clustered", "lengths", "negative", "large"])
def test_products_equal_a_full_search(spark, monkeypatch, kind):
    monkeypatch.setattr(maxproduct, "BUCKET_VECTORS", 60)
    monkeypatch.setattr(maxproduct, "BLOCK_QUERIES", 16)
    vectors = integers(kind, np.random.default_rng(4))
    table = spark.createDataFrame([*vectors.items(), (3, vectors[3]), (5000, None), (5001, [1, None]), (5002, [1]), (5003, []),
                                   (None, vectors[1])], "vec_id long, vector array<long>")
    found = maxproduct.search(table, table.where("vec_id % 20 = 0"), 7)
    expected = plain_products(vectors, {i: v for i, v in vectors.items() if i % 20 == 0}, 7)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_few_vectors_all_come_back(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [0, 0]), (2, [-1, 0])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in maxproduct.search(table, table, 20).orderBy("query_id", "rank").collect()] == [
        (0, 1, 1, 0), (0, 2, 2, -1), (1, 1, 0, 0), (1, 2, 2, 0), (2, 1, 1, 0), (2, 2, 0, -1)]


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert collocations.mine(docs).count() == 0 and divergence.audit(docs).count() == 0
    assert maxproduct.search(*[spark.createDataFrame([], "vec_id long, vector array<long>")] * 2, 3).count() == 0


def test_reports_on_a_data_folder(spark, table_dir):
    """The values of the whole-table reports, with vectors of floats and odd components."""
    rows = corpus(3, 120)
    rng = np.random.default_rng(8)
    vectors = {i: rng.normal(0, 1, 6).astype(np.float32) for i in range(90)}
    broken = [(100, None), (120, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (140, [float("nan")] * 6), (160, [float("inf")] * 6)]
    folder = table_dir(documents=(rows, "doc_id long, text string, lang string, source string"),
                       embeddings=([(i, v.tolist()) for i, v in vectors.items()] + broken, "vec_id long, embedding array<float>"))
    assert sorted(map(tuple, queries.phrase_collocations(spark, folder).collect())) == sorted(plain_phrases(rows, 3, 10, 50, 2000))
    assert sorted(map(tuple, queries.source_divergence(spark, folder).collect())) == sorted(plain_audit(rows, 3, 200))
    whole = {i: np.floor(64 * v.astype(np.float64)).astype(int).tolist() for i, v in vectors.items()}
    assert sorted(map(tuple, queries.largest_products(spark, folder).collect())) == sorted(
        plain_products(whole, {i: v for i, v in whole.items() if i % 20 == 0}, 20))


def test_all_reports_and_the_pipeline_take_empty_tables(spark, table_dir):
    folder = table_dir(documents=([], "doc_id long, text string, lang string, source string, n_chars long"),
                       labels=([], "doc_id long, quality int, toxic int"), pages=([], "page_id long, url string, html string"),
                       benchmark=([], "item_id string, text string"), embeddings=([], "vec_id long, embedding array<float>"))
    for query in (queries.nearest_vectors, queries.page_archives, queries.page_texts, queries.surrogate_texts, queries.mixed_sources,
                  queries.benchmark_leaks, queries.near_duplicate_classes, queries.without_repeats, queries.token_files,
                  queries.document_quality, corpus_pipeline.run):
        assert query(spark, folder).count() == 0, query.__name__
