"""Quality, near-duplicates, leaks, mixing and token files against plain Python versions.

All texts are invented for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from streamlens.llm import decontaminate, mixing, neardup, quality, tokenfile
from streamlens.llm.fmindex import FMIndex, suffix_array

ODD_TEXTS = [None, "", " \n ", "!!!", "one", "é" * 50, "a b c d e", "x\x00y   z"]


def sentence(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


# --- index

@pytest.mark.parametrize("size,alphabet", [(1, 1), (40, 1), (300, 2), (2000, 30)])
def test_suffix_array_sorts_all_suffixes(size, alphabet):
    text = np.random.default_rng(size).integers(0, alphabet, size)
    expected = sorted(range(size), key=lambda i: text[i:].tolist())
    assert suffix_array(text).tolist() == expected


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(3)
    text = np.concatenate([rng.integers(0, 4, 500), np.tile([1, 2, 3], 50)])
    index = FMIndex(text)
    phrases = np.array([[1, 2, 3], [3, 3, 3], [0, 1, 0], [9, 1, 2]])
    low, high = index.search(phrases)
    for phrase, a, b in zip(phrases.tolist(), low, high):
        found = sorted(index.locate(np.arange(a, b)).tolist())
        assert found == [i for i in range(len(text) - 2) if text[i:i + 3].tolist() == phrase]


# --- leaks

def test_leaks_match_a_direct_search(spark, monkeypatch):
    rng = random.Random(1)
    items = [(i, sentence(rng, n)) for i, n in enumerate([30, 25, 10, 3, 40])] + [(7, None), (8, "..."), (None, "lone item")]
    texts = [sentence(rng, 50) + "; " + items[0][1].upper()[:90] + " " + sentence(rng, 20), items[3][1] + "!",
             items[1][1] + " - " + items[1][1] + " " + items[4][1], "a LONE, item", sentence(rng, 5000), *ODD_TEXTS]
    for block in (60_000, 20):  # the second needs several blocks
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        found = decontaminate.find(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
        assert found.count() == len(texts)
        for row in found.collect():
            words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
            hit, names = set(), set()
            for name, item in items:
                item_words = re.findall(r"[0-9a-z]+", item.lower()) if item else []
                width = min(10, len(item_words))
                for j in range(len(item_words) - width + 1 if width else 0):
                    for i in range(len(words) - width + 1):
                        if words[i:i + width] == item_words[j:j + width]:
                            hit.update(range(i, i + width))
                            names.add(name)
            assert (row.leak.n_words, row.leak.n_hit) == (len(words), len(hit))
            assert row.leak["items"] == sorted(str(n) for n in names if n is not None)
            kept = row.text or ""
            for span in reversed(row.leak.spans):
                kept = kept[:span.start] + "|" + kept[span.end:]
            assert len(re.findall(r"[0-9A-Za-z\u0080-\U0010ffff]+", kept)) == len(words) - len(hit)


def test_an_item_with_very_many_words_is_found_whole(spark):
    item = " ".join(f"w{i}" for i in range(70_000))
    texts = [item, "start " + item[-600:] + " end", "w1 w2"]
    found = decontaminate.find(documents(spark, texts), spark.createDataFrame([(1, item)], "item_id long, text string"))
    leaks = {r.doc_id: r.leak for r in found.collect()}
    inside = len(item[-600:].split()) - (item[-601] != " ")
    assert [leaks[i].n_hit for i in range(3)] == [70_000, inside, 0] and leaks[0]["items"] == ["1"]



def test_no_items_no_leaks(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r.leak.n_hit for r in decontaminate.find(documents(spark, ODD_TEXTS), none).collect()} == {0}


# --- near-duplicates

def test_signature_agreement_estimates_weighted_similarity():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 400).astype(np.uint64)
    a, b = np.sort(np.concatenate([base, base[:100]])), np.sort(np.concatenate([base[40:], base[:100]]))
    signed = neardup.signatures([a, b] * 20 + [np.sort(base[:1])])
    share = (signed[0] == signed[1]).mean()
    assert abs(share - neardup.similarity(a, b)) < 0.15
    assert (signed[0] == signed[2]).all()


def test_classes_match_all_pairs(spark):
    rng = random.Random(2)
    texts = [sentence(rng, 200, 5000) for _ in range(40)]
    for base in range(8):
        words = texts[base].split()
        for _ in range(6):
            edited = words[:]
            for _ in range(rng.randrange(6)):
                edited[rng.randrange(len(edited))] = "edited"
            texts.append(" ".join(edited))
    texts += ODD_TEXTS + ["", "!!!", None, "One", "A b c-d e"] + [texts[0]] * 30
    hashes = neardup._WordHashes()
    sets = [neardup.shingles(neardup.words(t), hashes) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            same = neardup.similarity(sets[i], sets[j]) >= 0.8 if len(sets[i]) and len(sets[j]) else (
                texts[i] is not None and texts[i] == texts[j])
            if same:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    docs = documents(spark, texts)
    assert {r.doc_id: r.class_id for r in neardup.classes(docs).collect()} == dict(enumerate(label))
    assert {r.doc_id for r in neardup.keep_one(docs).collect()} == set(label)


def test_pairs_on_a_common_template_are_found(spark, monkeypatch):
    monkeypatch.setattr(neardup, "NEIGHBOURS", 0)  # a small table then has buckets in which not all meet
    rng = random.Random(8)
    template, texts = sentence(rng, 350, 10**6), []
    for i in range(150):
        own, start = sentence(rng, 40, 10**6), sentence(rng, 10, 10**6)
        texts.append(f"{template} {start} {own}")
        if i % 5 == 0:  # one in five has a near copy
            texts.append(f"{template} {start} {sentence(rng, 40, 10**6)}")
    hashes = neardup._WordHashes()
    sets = [neardup.shingles(neardup.words(t), hashes) for t in texts]
    pairs = {(i, j) for j in range(len(texts)) for i in range(j) if neardup.similarity(sets[i], sets[j]) >= 0.8}
    assert len(pairs) == 30
    found = neardup.classes(documents(spark, texts)).where("doc_id != class_id").collect()
    assert {(r.class_id, r.doc_id) for r in found} == pairs


def test_classes_of_nothing(spark):
    assert neardup.classes(documents(spark, [])[["doc_id", "text"]]).count() == 0


# --- mixing

def shares(leaves, weights, budget, epochs):
    """Budget of each leaf by sharing out again and again among children with room left."""
    def fill(paths, part, depth):
        if depth == len(weights):
            return {paths[0]: min(part, leaves[paths[0]] * epochs)}
        groups = {}
        for path in paths:
            groups.setdefault(path[depth], []).append(path)
        room = {g: sum(leaves[p] * epochs for p in ps) for g, ps in groups.items()}
        weight = {g: weights[depth].get(g, 1.0) for g in groups}
        given, active, left = dict.fromkeys(groups, 0.0), {g for g in groups if weight[g] > 0}, part
        while active and left > 1e-9:
            unit = min(left / sum(weight[g] for g in active), min((room[g] - given[g]) / weight[g] for g in active))
            for g in active:
                given[g] += unit * weight[g]
            left -= unit * sum(weight[g] for g in active)
            active = {g for g in active if room[g] - given[g] > 1e-9}
        return {k: v for g, ps in groups.items() for k, v in fill(ps, given[g], depth + 1).items()}
    return fill(list(leaves), budget, 0)


def test_shortages_go_to_siblings_before_ancestors(spark):
    leaves = {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 20, ("b", "y"): 30, ("c", "x"): 500, ("c", None): 400}
    weights = ({"a": 1.0, "b": 2.0, "c": 1.0}, {"x": 3.0})
    frame = spark.createDataFrame([(*k, v) for k, v in leaves.items()], "g string, h string, tokens long")
    for budget, epochs in ((400, 1), (1200, 2), (10**6, 3)):
        found = {(r.g, r.h): r.budget for r in mixing.leaf_budgets(frame, ["g", "h"], weights, budget, epochs).collect()}
        expected = shares(leaves, weights, budget, epochs)
        assert found.keys() == expected.keys()
        assert all(abs(found[k] - expected[k]) <= 1 for k in found)


def test_mix_fills_budgets_with_whole_epochs_then_a_prefix(spark):
    rows = [(i, "ab"[i % 5 == 0], None if i % 7 == 0 else "s", 1 + i % 13) for i in range(900)] + [(None, "a", "s", None), (5, "z", "s", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, g string, epoch string, n long").withColumnRenamed("epoch", "h")
    out = mixing.mix(docs, ["g", "h"], ({"a": 1.0, "b": 3.0, "z": 0.0}, {}), "n", budget=6000, max_epochs=3)
    again = mixing.mix(docs, ["g", "h"], ({"a": 1.0, "b": 3.0, "z": 0.0}, {}), "n", budget=6000, max_epochs=3)
    picked = out.collect()
    assert sorted(map(str, picked)) == sorted(map(str, again.collect()))
    assert not [r for r in picked if r.g == "z"]
    total = sum(r.n or 0 for r in picked)
    assert 6000 - 4 * 13 <= total <= 6000
    for g, h in {(r.g, r.h) for r in picked}:
        of = [r for r in rows if (r[1], r[2]) == (g, h)]
        epochs = {}
        for r in picked:
            if (r.g, r.h) == (g, h):
                epochs.setdefault(r.epoch, []).append(r.doc_id)
        assert all(len(epochs[e]) == len(of) for e in range(max(epochs)))
        assert all(len(ids) == len(set(ids)) for ids in epochs.values())
    assert mixing.mix(docs.limit(0), ["g", "h"], ({}, {}), "n").count() == 0


# --- token files

@pytest.mark.parametrize("counts,longest", [([1, 1, 2, 3, 5, 8], 3), ([1, 1, 2, 3, 5, 8], 5), ([7], 4), ([4, 4], 1)])
def test_code_lengths_are_the_best_within_the_limit(counts, longest):
    codes = itertools.product(range(1, longest + 1), repeat=len(counts))
    best = min(np.dot(c, counts) for c in codes if sum(2.0 ** -n for n in c) <= 1)
    found = tokenfile.code_lengths(np.array(counts), longest)
    assert np.dot(found, counts) == best and found.max() <= longest and sum(2.0 ** -found) <= 1


def test_coded_ids_come_back():
    rng = np.random.default_rng(0)
    ids = (rng.zipf(1.3, 30_000) % 40_000).astype(np.uint32)
    tokens, counts = np.unique(ids, return_counts=True)
    code = tokenfile.Code(tokens.astype(np.int64), tokenfile.code_lengths(counts))
    parts = [ids[:1], ids[1:257], ids[257:9000], ids[9000:]]
    blocks = [(*code.encode(p), len(p)) for p in parts]
    assert all((a == b).all() for a, b in zip(code.decode(blocks), parts))


def test_pieces_get_the_ids_of_the_tokenizer():
    """Letters that end in a mark once normalized join the punctuation after them."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), tokenfile._Encoder(path)
    for text in ["GEREKL\u0130.", "\u092c\u095c, x", "\ufb2a!", "caf\u00e9. CAFE\u0301.", "\u039f\u0394\u039f\u03a3. it's. 5."]:
        assert np.frombuffer(encoder.encode(text), encoder.id_type).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_words_of_letters_are_encoded_without_being_split():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), tokenfile._Encoder(path)
    odd = [f"x{chr(c)}Y {chr(c)}" for c in range(0x20, 0x250)]
    for text in odd:
        assert np.frombuffer(encoder.encode(text), encoder.id_type).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    encoder.tokenizer = None  # only the model is needed from here on
    text = "stra\u00dfenlaternchen \u00c9t\u00e9s unheardofword"
    assert np.frombuffer(encoder.encode(text), encoder.id_type).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_forms_of_a_word_are_looked_up_once():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), tokenfile._Encoder(path)
    texts = ["Lantern, lantern!\nLANTERN", None, "", "lantern?! lantern"]
    odd = [*ODD_TEXTS, "<|endoftext|>, X<|endoftext|>. <|ENDOFTEXT|>!", "it's. 'S a.b, \t.c\r. d\0. 5.", " ".join(f"{chr(c)}.' A{chr(c)}?" for c in range(0x21, 0x250))]
    for given in (texts, odd):
        if given is odd:
            assert set(encoder) == {"lantern", ",", "!", "?!", ""}
        ids, ends = encoder.encode_all(pa.array(given, pa.string()))
        found = [part.tolist() for part in np.split(ids, ends)[:-1]]
        assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in given]


def test_token_table_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    rows = [(i, t) for i, t in enumerate([*ODD_TEXTS, "<|endoftext|> x", "don't\tstop 42", sentence(rng, 90_000), "é É"])]
    rng.shuffle(rows)
    tokenfile.write(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path), path, 2)
    found = {r.id: (r.start, bytes(r.ids)) for r in tokenfile.read(spark, str(tmp_path)).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for key, text in sorted(rows):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[key] == (start, np.array(ids, "<u4").tobytes())
        start += len(ids)


# --- quality

def test_quality_separates_held_out_texts(spark):
    rng = random.Random(6)
    good = [sentence(rng, 80) for _ in range(120)]
    bad = [" ".join(f"{w}$$$" for w in sentence(rng, 60).split()) for _ in range(120)]
    rows = [(i, t, int(i < 120)) for i, t in enumerate(good + bad)] + [(999, None, 1), (998, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.train(labelled.where("doc_id % 4 != 0"))
    scored = labelled.where("doc_id % 4 = 0 OR label IS NULL OR text IS NULL").withColumn("score", quality.score(model)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    judged = [(r.score >= 0.5) == bool(r.label) for r in scored if r.text and r.label is not None]
    assert np.mean(judged) > 0.95
    with pytest.raises(ValueError):
        quality.train(labelled.limit(0))
