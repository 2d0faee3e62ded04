"""Groups equal those of a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from custodia.llm import linking, near_duplicates as nd, words


def brute(rows, size=5, percent=75):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            if x < y and sets[x] and 100 * len(sets[x] & sets[y]) >= percent * len(sets[x] | sets[y]):
                a, b = sorted((root(x), root(y)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in sets}


def made_up_documents(rng):
    vocabulary = ["".join(rng.choices("abcdefgé", k=rng.randint(1, 7))) for _ in range(900)]
    rows = [None, "", " \n\t ", "one", "One", "one two", "a b c d e", "A  b\nc d E", "a b c d e f", "x " * 400, "x " * 90]
    for length in (6, 9, 14, 30, 60, 200, 700):
        for _ in range(4):
            base = rng.choices(vocabulary, k=length)
            rows.append(" ".join(base))
            for edits in (0, 1, 1, 2, 3, length // 30, length // 20):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(length)] = rng.choice(vocabulary)
                rows.append(" ".join(copy))
    base = rng.choices(vocabulary, k=150)
    for _ in range(120):  # a large group of near copies, some of them only linked through others
        copy = list(base)
        for _ in range(rng.randint(1, 4)):
            copy[rng.randrange(150)] = rng.choice(vocabulary)
        rows.append(" ".join(copy))
    rows += [" ".join(base)] * 40
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_brute_force(spark, seed):
    rows = made_up_documents(random.Random(seed))
    expected = brute(rows)
    docs = spark.createDataFrame([(i, t, "other") for i, t in rows], "doc_id long, text string, node string")
    got = nd.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {r.node: (r.n_shingles, r.component_id) for r in got} == expected
    assert all(r.kept == (r.node == r.component_id) for r in got)


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (None, "q r s t u v"), (8, None), (9, "z"), (9, "z")]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted((r.node or -1, r.component_id or -1, r.kept) for r in got)
    assert found == [(-1, -1, True), (-1, 3, False), (3, 3, True), (8, 8, True), (9, 9, True), (9, 9, True)]


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_estimate_is_close_to_the_true_similarity():
    rng = np.random.default_rng(3)
    for n, shared in ((300, 240), (300, 150), (5000, 4000), (12, 9)):
        pool = np.unique(words.mix(rng.integers(1, 1 << 62, 2 * n).astype(np.uint64)))
        rng.shuffle(pool)
        x, y = np.sort(pool[:n]), np.sort(pool[n - shared : 2 * n - shared])
        left, right = (nd.signature(s)[None, :] for s in (x, y))
        estimate = nd.estimated_jaccard(left, right, np.array([n]), np.array([n]))[0]
        assert abs(estimate - shared / (2 * n - shared)) < 0.2


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in linking.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
