import random

import numpy as np
from pyspark.sql import functions as F

from custodia.operators.ordering import cumulative_counts, number_rows, weighted_quantiles


def test_number_rows_is_a_dense_sequence(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(-50, 50), i, rnd.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b int, x double")
    expected = {(a, b): i + 1001 for i, (a, b, _) in enumerate(sorted(rows, key=lambda r: (r[0], r[1])))}
    for parts in (1, 7):
        out = number_rows(df.repartition(parts), ["a", "b"], "k", start=1000, partitions=5).collect()
        assert {(r.a, r.b): r.k for r in out} == expected


def test_number_rows_on_timestamps(spark):
    df = spark.createDataFrame([(i, f"2024-01-{1 + i % 28:02d} 10:00:00") for i in range(100)], "id int, s string")
    df = df.withColumn("ts", F.to_timestamp("s"))
    out = number_rows(df, ["ts", "id"], partitions=4).orderBy("position").collect()
    keys = [(r.ts, r.id) for r in out]
    assert keys == sorted(keys) and [r.position for r in out] == list(range(1, 101))


def test_weighted_quantiles_match_numpy(spark):
    rnd = random.Random(3)
    data = {"a": [rnd.choice([1, 2, 2, 3, 10, 10, 10]) for _ in range(501)],
            "b": [rnd.gauss(0, 1) for _ in range(37)], "c": [5.0]}
    rows = [(g, float(v)) for g, vs in data.items() for v in vs]
    counts = spark.createDataFrame(rows, "g string, x double").groupBy("g", "x").agg(F.count(F.lit(1)).alias("n"))
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 0.95, 1.0]
    got = {(r.g, round(r.p, 6)): r.q for r in weighted_quantiles(counts, ["g"], "x", probs).collect()}
    for g, vs in data.items():
        for p in probs:
            assert abs(got[(g, round(p, 6))] - float(np.percentile(vs, p * 100))) < 1e-9


def test_cumulative_counts(spark):
    counts = spark.createDataFrame([("g", 1.0, 2), ("g", 2.0, 3), ("g", 5.0, 1), ("h", 0.0, 4)], "grp string, x double, n long")
    got = {(r.grp, r.x): (r.before, r.through) for r in cumulative_counts(counts, ["grp"], "x", partitions=3).collect()}
    assert got == {("g", 1.0): (0, 2), ("g", 2.0): (2, 5), ("g", 5.0): (5, 6), ("h", 0.0): (0, 4)}
