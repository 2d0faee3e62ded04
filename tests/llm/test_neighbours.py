"""Recall against brute force on made-up clustered vectors; exact results where all parts are visited; odd rows."""

import numpy as np
import pyarrow as pa

from custodia.llm import neighbours as n


def brute(vectors, queries, k):
    ids, x = np.array(list(vectors)), np.array(list(vectors.values()))
    out = {}
    for q in queries:
        score = (x * vectors[q]).sum(axis=1)
        out[q] = sorted((-s, i) for s, i in zip(score.tolist(), ids.tolist()) if i != q)[:k]
    return out


def test_recall(spark, monkeypatch):
    monkeypatch.setattr(n, "PART_SIZE", 200)
    monkeypatch.setattr(n, "ENOUGH", 100)
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 24))
    x = (centres[rng.integers(0, 40, 3000)] + 0.5 * rng.normal(size=(3000, 24))).round(4)
    vectors = {i: v for i, v in enumerate(x)}
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    expected = brute(vectors, range(0, 3000, 20), 10)
    found = {}
    for r in n.nearest(frame, frame.where("vec_id % 20 = 0"), 10).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hit = sum(len({i for i, _ in found[q].values()} & {i for _, i in expected[q]}) for q in expected)
    assert hit / (10 * len(expected)) > 0.9
    for q, best in found.items():
        assert sorted(best) == list(range(1, 11))
        assert all(np.isclose(s, vectors[i] @ vectors[q]) for i, s in best.values())


def test_equal_vectors_ties_and_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    same = [(i, [1.0, 0.5]) for i in range(100, 160)]
    odd = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, [1.0]), (None, [1.0, 1.0])]
    rows = same + odd + [(20, [2.0, 1.0]), (40, [-1.0, 0.0]), (40, [-1.0, 0.0])]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, part string")
    got = sorted(n.nearest(frame, frame.where("vec_id in (100, 20, 3)"), 5).collect())
    assert [(r.query_id, r.vec_id, r.score) for r in got] == [
        *((20, i, 2.5) for i in range(100, 105)), (100, 20, 2.5), *((100, i, 1.25) for i in range(101, 105)),
    ]
    assert n.nearest(frame.limit(0), frame.limit(0)).count() == 0


def test_later_parts_pass_on_only_what_is_near_enough():
    known = pa.table({"vector": [[float(i), 1.0] for i in range(50)], "ids": [[i, 100 + i] for i in range(50)]})
    asked = pa.table({"id": [149, 7, 8], "vector": [[1.0, 0.0]] * 3, "least": [48.0, float("-inf"), 50.0]})
    found = n.search(asked, known, 4).to_pylist()
    assert [(r["query_id"], r["vec_id"], r["score"]) for r in found] == [
        (149, 49, 49.0), (149, 48, 48.0), (149, 148, 48.0), (7, 49, 49.0), (7, 149, 49.0), (7, 48, 48.0), (7, 148, 48.0),
    ]


def test_all_parts_give_the_exact_neighbours(spark, monkeypatch):
    monkeypatch.setattr(n, "PART_SIZE", 100)
    monkeypatch.setattr(n, "SURE", 2)
    rng, visited, store = np.random.default_rng(1), [], n.stored
    monkeypatch.setattr(n, "stored", lambda df, name: visited.append(name) or store(df, name))
    vectors = dict(enumerate(rng.normal(size=(900, 8)).round(1)))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    got = n.nearest(frame, frame.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect()
    expected = brute(vectors, range(0, 900, 20), 10)
    assert "found" in visited
    assert [(r.query_id, r.vec_id) for r in got] == [(q, i) for q, best in expected.items() for _, i in best]
