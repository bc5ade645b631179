"""Spelling variants, lexical search and tree-joined BPE against plain Python, over small made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from fieldtally.llm import bpe_tree, lexical, spelling
from fieldtally.llm.tokenize import tokenizer_path

BPE = tokenizer_path("byte_bpe_50k.json")


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants(spark):
    rng = np.random.default_rng(3)
    words = {"".join(rng.choice(list("abé"), rng.integers(3, 8))) for _ in range(400)}
    for size in (46, 47, 48, 49, 60, 300):  # on both sides of the longest words in the trie
        word = "".join(rng.choice(list("xyz"), size))
        words |= {word, word[1:], word[:-1], word[:20] + "q" + word[20:], word[:30] + "r" + word[31:], word + "xx"}
    counts = {w: int(n) for w, n in zip(sorted(words), 10 ** rng.integers(0, 6, len(words)))}
    rows = [(w, n, 1) for w, n in counts.items()] + [(None, 5, 1), ("ab", 5, 1), ("", 5, 1)]
    found = {r.word: r for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long, near int")).collect()}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    forms = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in words}
    forms = {w: f if f and counts[f] >= 10 * counts[w] else None for w, f in forms.items()}
    assert found.keys() == words
    for word, row in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert tuple(row) == (word, forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Éclairs ÉCLAIRS, notebook2notebook"), (2, None), (3, ""), (3, "notebook short")], "doc_id long, text string")
    assert {tuple(r) for r in spelling.count_words(spelling.words_of(docs)).collect()} == {("notebook", 3), ("Éclairs", 2)}
    assert {r.word for r in spelling.words_of(docs).collect()} == {"Éclairs", "notebook"}
    assert spelling.spelling_variants(spelling.count_words(spelling.words_of(docs.limit(0)))).count() == 0


TEXTS = ["one two three", "One one one; two-two 3", None, "", "?!", "four é two", "three " * 40, "one two three", "é" * 9, "x two"]


@pytest.mark.parametrize("small", [True, False])
def test_lexical_search(spark, monkeypatch, small):
    if small:  # many trees of few documents, and a block for each item
        monkeypatch.setattr(lexical, "TREE_ROWS", 40)
        monkeypatch.setattr(lexical, "LEAF_ROWS", 4)
        monkeypatch.setattr(lexical, "BLOCK_TERMS", 3)
        monkeypatch.setattr(lexical, "RUN_BYTES", 8)
    rng = np.random.default_rng(4)
    texts = TEXTS + [" ".join(rng.choice(["one", "two", "three", "four", "five", "six"], rng.integers(1, 30))) for _ in range(300)]
    items = [(1, "one two"), (2, "Three, three é"), (3, None), (4, "nowhere"), (5, "six five four three"), (None, "x"), (5, "one")]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, score int").repartition(3)
    found = lexical.search(docs, spark.createDataFrame(items, "item_id long, text string"), k=7).collect()

    def terms(text):
        return re.findall("[a-z0-9é]+", (text or "").lower())
    counts = [Counter(terms(t)) for t in texts]
    n_docs, n_terms = sum(map(bool, counts)), sum(c.total() for c in counts)
    want = []
    for item, own in {1: "one two", 2: "three é", 5: "six five four three one", None: "x"}.items():
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in counts) + 1))) for t in own.split()}
        scores = [(-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * (10 + 90 * c.total() * n_docs // n_terms))) for t, w in weights.items()), i)
                  for i, c in enumerate(counts)]
        want += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0])[:7], 1)]
    assert {tuple(r) for r in found} == set(want) and len(found) == len(want)


def test_lexical_search_without_rows(spark):
    some = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    docs = some.withColumnRenamed("item_id", "doc_id")
    assert lexical.search(docs.limit(0), some).count() == lexical.search(docs, some.limit(0)).count() == 0


def test_joined_parts_equal_the_whole():
    codec, rng = bpe_tree.Codec.of(BPE), np.random.default_rng(6)
    alphabets = ["ab", "the rain", " \n", "'re'll s", "éß漢字🙂", "aeiounrst", "0123", "<|endoftext|>"]
    texts = ["".join(rng.choice(list(alphabets[i % len(alphabets)]), rng.integers(2, 900))) for i in range(400)]
    texts += ["a" * 5000, " " * 3000 + "x", "🙂" * 999, "x<|endoftext|>y" * 50, "don't we'll they're " * 40]
    for text in texts:
        cuts = [0, *sorted(rng.integers(0, len(text), 4).tolist()), len(text)]
        parts = [codec.ids(text[a:b]) for a, b in zip(cuts, cuts[1:])]
        assert np.array_equal(codec.join_all(parts), codec.ids(text)), text[:80]
        assert codec.decode(codec.ids(text)) == text


def test_encode_and_decode(spark):
    long = "antidisestablishment" * 40 + " and so on, don't we? " * 30
    texts = [None, "", "one", long, long, long[3:], "é漢🙂\r\n\t " * 90, "a <|endoftext|> b"]
    docs = spark.createDataFrame([(i if i != 4 else 3, t, b"x") for i, t in enumerate(texts)] + [(None, long, b"x")], "doc_id long, text string, ids binary")
    rows = bpe_tree.decode(bpe_tree.encode(docs, BPE, leaf=100), BPE).collect()
    codec = bpe_tree.Codec.of(BPE)
    assert sorted((r.doc_id or -1, r.text) for r in rows) == sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    assert all(np.array_equal(np.frombuffer(r.ids, "<u4"), codec.ids(r.text)) for r in rows)
    assert bpe_tree.encode(docs.limit(0), BPE).count() == 0
