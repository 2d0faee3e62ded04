"""As-of joins and overlapping intervals against brute force, with one key that has most of the rows."""

import random

from custodia.operators.asof import latest_before
from custodia.operators.intervals import overlaps


def test_latest_before(spark):
    rng = random.Random(4)
    key = lambda: rng.choice([1, 1, 1, 2, 3, None])
    versions = [(key(), rng.randrange(60), i) for i in range(60)] + [(4, None, 99)]
    events = [(i, key(), rng.choice([None, *range(60)])) for i in range(400)] + [(400, 4, 10), (401, 9, 10), (401, 9, 10)]
    found = latest_before(
        spark.createDataFrame(events, "id int, k int, at int").repartition(5), spark.createDataFrame(versions, "k int, since int, v int"),
        "k", "at", "since", partitions=9)
    assert found.columns == ["id", "k", "at", "version"]
    best = lambda k, at: max(((since, v) for other, since, v in versions if None not in (k, at, since) and other == k and since <= at), default=None)
    got = sorted((r.id, r.version and (r.version.since, r.version.v)) for r in found.collect())
    assert got == sorted((i, best(k, at)) for i, k, at in events)
    assert latest_before(found.drop("version").limit(0), found.selectExpr("k", "at as since").limit(0), "k", "at", "since").count() == 0


def brute_overlaps(rows):
    """Step through every moment of each key."""
    out = []
    for key in {k for k, _, _ in rows if k is not None}:
        held = [(s, 1000 if e is None else e) for k, s, e in rows if k == key and s is not None and (e is None or e > s)]
        count = [sum(s <= t < e for s, e in held) for t in range(1001)]
        start = None
        for t in range(1001):
            if count[t] >= 2 and start is None:
                start = t
            if start is not None and count[t] < 2:
                out.append((key, start, None if t == 1000 else t, sum(s < t and e > start for s, e in held), max(count[start:t])))
                start = None
    return out


def test_overlaps(spark):
    rng = random.Random(8)
    rows = [(rng.choice([1, 1, 1, 2, 3]), s := rng.randrange(900), rng.choice([None if i % 150 == 3 else s + rng.randrange(-2, 9)])) for i in range(500)]
    rows += [(7, 1, 5), (7, 5, 9), (8, 1, 5), (8, 1, 5), (8, 5, 9), (8, 5, 9), (None, 1, 9), (None, 1, 9), (9, None, 5), (9, 1, 5)]
    found = overlaps(spark.createDataFrame(rows, "bed int, a int, b int"), "bed", "a", "b", partitions=7)
    assert sorted(map(repr, (tuple(r) for r in found.collect()))) == sorted(map(repr, brute_overlaps(rows)))
    assert overlaps(spark.createDataFrame([], "bed int, a int, b int"), "bed", "a", "b").count() == 0
