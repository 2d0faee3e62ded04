"""Exact counts and base scores, counts from the filter, and scores that do not depend on its parts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from custodia.llm import ngrams as g


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdé,.", k=rng.randint(1, 6))) for _ in range(300)]
    phrases = [" ".join(rng.choices(words, k=6)) for _ in range(20)]
    docs = [(i, " ".join(rng.choice(phrases) for _ in range(rng.randint(1, 30)))) for i in range(300)]
    return docs + [(1000, None), (1001, ""), (1002, " \n "), (1003, "Word WORD word"), (None, "word"), (5, "again"), (5, "again")]


def low(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_base_score_is_exact_and_pairs_help(spark, rows, monkeypatch):
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double")
    learn = docs.where("doc_id % 3 != 0")
    seen = Counter(w for i, t in rows if i is not None and i % 3 for w in low(t))
    n, v = sum(seen.values()), len(seen)
    expected = sorted(
        (i or -1, len(low(t)), sum(seen[w] > 0 for w in low(t)), round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in low(t)), 6))
        for i, t in rows
    )
    once = g.score(docs, learn).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in once) == expected
    assert {r.train_tokens for r in once} == {n}
    held_out = [r for r in once if r.doc_id is not None and r.doc_id % 3 == 0 and r.doc_id < 300]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)  # less negative
    for name in ("SPAN_BYTES", "BLOCK_BYTES", "MOST_FILTER_BYTES"):
        monkeypatch.setattr(g, name, 9000)
    parts = g.score(docs, learn).collect()
    assert sorted((r.doc_id or -1, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in parts) == expected
    assert np.isclose(sum(r.score for r in parts), sum(r.score for r in once), rtol=0.02)


def test_filter_gives_counts_back():
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(0, 1 << 63, 20_000).astype(np.uint64))
    counts = np.minimum(rng.zipf(1.6, len(keys)), 1 << 40)
    data = g.filter_bits(keys, counts)
    known = g.Filter(0, 0, data, np.zeros(1, np.int64), np.array([8 * len(data)]))
    found = g.pair_counts(keys, np.zeros(len(keys), np.int64), known)
    assert (found >= counts / 2).all() and np.mean(found < 2 * counts) > 0.9
    others = rng.integers(1 << 63, (1 << 64) - 1, 20_000, dtype=np.uint64)
    assert np.mean(g.pair_counts(others, np.zeros(len(others), np.int64), known) > 0) < 0.06


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = g.score(docs, docs.limit(0)).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in found) == [(1, 3, 0, 0, 0, 0), (2, 1, 0, 0, 0, 0)]
    assert g.score(docs.limit(0), docs).count() == 0


def test_probabilities_after_a_word_add_up_to_at_most_one(spark):
    """All words of a made-up vocabulary after its most frequent ones."""
    rng = np.random.default_rng(2)
    names, share = [f"w{i}" for i in range(3000)], 1 / np.arange(1, 3001)
    docs = [(" ".join(rng.choice(names, 400, p=share / share.sum())),) for _ in range(300)]
    counted = g.count(spark.createDataFrame(docs, "text string"), 1).collect()
    words = next(r for r in counted if r.kind == 1)
    keys, counts = g.unpack(words["keys"]), np.frombuffer(words["counts"], "<i8")
    bits = np.frombuffer(next(r for r in counted if r.kind == 2)["counts"], np.uint8)
    known = g.Filter(0, 0, bits, np.zeros(1, np.int64), np.array([8 * len(bits)]))
    single = (counts + 1) / (counts.sum() + len(keys) + 1)
    for at in np.argsort(-counts)[:40]:
        both = g.pairs(np.insert(keys, np.arange(len(keys)), keys[at]), np.array([0, 2 * len(keys)]))[1::2]
        found = np.minimum(g.pair_counts(both, np.zeros(len(both), int), known), np.minimum(counts[at], counts))
        assert 0.5 < g.smoothed(found, counts[at], single).sum() <= 1


def test_documents_are_read_as_often_whatever_the_size_of_the_filter(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    steps = lambda: g.score(docs, docs)._jdf.queryExecution().optimizedPlan().toString().count("\n")
    once = steps()
    for name in ("SPAN_BYTES", "MOST_FILTER_BYTES"):
        monkeypatch.setattr(g, name, 2000)
    assert steps() == once
