"""Chances equal those of enumerating all labellings; made-up documents are told apart; odd rows."""

import itertools
import random

import numpy as np

from custodia.llm import quality as q


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    first, steps = np.array([0, 3, 3, 4, 9]), rng.normal(size=(2, 2))
    good = rng.normal(size=9)
    chance, pairs = q.forward_backward(good, steps, first)
    expected, total = np.zeros(9), np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:]):
        all_ways = list(itertools.product((0, 1), repeat=b - a))
        weight = np.array([np.exp(sum(good[a + i] * s for i, s in enumerate(w)) + sum(steps[x, y] for x, y in zip(w, w[1:]))) for w in all_ways])
        weight /= weight.sum()
        for w, p in zip(all_ways, weight):
            expected[a:b] += p * np.array(w)
            for x, y in zip(w, w[1:]):
                total[x, y] += p
    assert np.allclose(chance, expected) and np.allclose(pairs.sum(axis=0), total)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(6)
    line = lambda: " ".join("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(rng.randint(4, 15))) + "."
    junk = lambda: rng.choice([lambda: line().upper().replace(" ", "!! "), lambda: " | ".join(line().split()), lambda: line()[:5] + " buy" * 20])()
    rows = []
    for i in range(700):
        bad = i % 3 == 0
        rows.append((i, "\n".join([line()] * (i % 2) + [junk() if bad else line() for _ in range(rng.randint(1, 9))]), int(not bad)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = q.fit_documents(docs.select("doc_id", "text"), docs.select("doc_id", "quality"))
    found = q.score(docs.where("crc32(cast(doc_id as string)) % 5 = 0"), model).collect()
    assert np.mean([(r.score >= 0.3) == bool(r.doc.quality) for r in found]) > 0.95
    odd = [(None, None, 1.0), (1, "", 1.0), (2, "\n\n\n", 1.0), (3, "a\n" * 20_000, 1.0), (3, "x" * 300_000, 1.0)]
    found = q.score(spark.createDataFrame(odd, "doc_id long, text string, score double"), model).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)


def test_one_kind_of_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    assert [r.score for r in q.score(docs, q.fit_documents(docs, labels)).collect()] == [1.0, 1.0]
    assert [r.score for r in q.score(docs, q.fit_documents(docs, labels.limit(0))).collect()] == [0.5, 0.5]
