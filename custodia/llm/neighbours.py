"""Approximate nearest neighbours with learned partitions.

A bounded sample of the vectors is joined into a neighbour graph, and the graph is cut into parts of even size
so that near vectors stay together. A small classifier learns the part of a vector and places all others. A
query goes to its most probable parts, where the inner products are computed exactly. It visits the first few of
them before the others, which then pass on only what is at least as near as the neighbours found so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from custodia.llm.training import bounded_sample
from custodia.sources.tables import stored

# Vectors that a part should hold, and how many of the sample it needs at least.
PART_SIZE, PART_SAMPLE = 2000, 60
# A query visits parts until they hold its neighbours with this probability, and this many vectors.
SURE, ENOUGH = 0.995, 500
# Candidates and queries that meet in one task.
BLOCK = 5000


class Partitions(NamedTuple):
    """The classifier: a vector's scores for all parts are `x @ weights + bias`, for x of length one."""

    weights: np.ndarray
    bias: np.ndarray


def neighbour_graph(x: np.ndarray, degree: int = 10) -> np.ndarray:
    """The `degree` nearest others of every row, by inner product, found in blocks."""
    near = []
    for a in range(0, len(x), 1000):
        product = x[a : a + 1000] @ x.T
        product[np.arange(len(product)), np.arange(a, a + len(product))] = -np.inf
        near.append(np.argpartition(-product, min(degree, len(x) - 1) - 1, axis=1)[:, :degree])
    return np.concatenate(near)


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12, slack: float = 1.1) -> np.ndarray:
    """Cut the graph into parts of at most `slack` times the even size, keeping neighbours together.

    Parts grow from distant seeds. Then every node moves to the part that most of its neighbours are in, as
    long as there is room.
    """
    rng, room = np.random.default_rng(3), int(np.ceil(slack * len(x) / parts))
    seeds = [0]
    nearest = x @ x[0]
    while len(seeds) < parts:
        seeds.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, x @ x[seeds[-1]])
    part, size = np.full(len(x), -1), np.zeros(parts, int)
    liking = x @ x[seeds].T
    for node in np.argsort(-liking.max(axis=1)):
        part[node] = np.where(size < room, liking[node], -np.inf).argmax()
        size[part[node]] += 1
    for _ in range(rounds):
        moved = 0
        for node in rng.permutation(len(x)):
            votes = np.bincount(part[graph[node]], minlength=parts).astype(float)
            votes[(size >= room) & (np.arange(parts) != part[node])] = -1
            best = int(votes.argmax())
            if votes[best] > votes[part[node]]:
                size[part[node]] -= 1
                size[best] += 1
                part[node] = best
                moved += 1
        if not moved:
            break
    return part


def fit(x: np.ndarray, parts: int, steps: int = 300) -> Partitions:
    """Learn `parts` partitions from a sample of vectors of length one."""
    if parts == 1 or len(x) < 2:
        return Partitions(np.zeros((x.shape[1] if x.ndim == 2 else 0, 1), np.float32), np.zeros(1, np.float32))
    graph = neighbour_graph(x)
    part = balanced_parts(x, graph, parts)
    # A node's target is the mix of its own part and those of its neighbours.
    target = np.zeros((len(x), parts), np.float32)
    np.add.at(target, (np.arange(len(x))[:, None], part[np.column_stack([graph, np.arange(len(x))])]), 1)
    target /= target.sum(axis=1, keepdims=True)
    own = np.column_stack([x, np.ones(len(x))]).astype(np.float32)
    weights, speed = np.zeros((own.shape[1], parts), np.float32), 0
    for _ in range(steps):
        score = own @ weights
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        speed = 0.9 * speed + own.T @ (target - chance) / len(x)
        weights += 3 * speed
    return Partitions(weights[:-1], weights[-1])


def _matrix(column: pa.Array, kind=np.float32) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _chances(x: np.ndarray, model: Partitions) -> np.ndarray:
    x = x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-30)
    score = x @ model.weights + model.bias
    chance = np.exp(score - score.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def usable(vectors: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """(id, vector) of the rows that can be compared: an id, no null or non-finite part, and not all zero.

    Vectors of another length than most take no part either.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0))
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (length.n if length else 0))


def search(asked: pa.Table, known: pa.Table, k: int) -> pa.Table:
    """The k nearest entries (vector, ids) of every query (id, vector, least), without those of a score below `least`."""
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(asked) and len(known):
        queries, entries = (_matrix(t["vector"].combine_chunks(), np.float64) for t in (asked, known))
        ids = known["ids"].to_pylist()
        for query, x, least in zip(asked["id"].to_pylist(), queries, asked["least"].to_pylist()):
            rough = entries @ x
            # Among equal or nearly equal products, the exact sums below decide.
            lowest = max(np.partition(rough, -min(k + 1, len(rough)))[-min(k + 1, len(rough))], least)
            near = np.flatnonzero(rough >= lowest - 1e-9 * abs(rough).max())
            exact = (entries[near] * x).sum(axis=1)
            best = sorted((-s, i) for s, e in zip(exact.tolist(), near) if s >= least for i in ids[e] if i != query)[:k]
            found["query_id"] += [query] * len(best)
            found["vec_id"] += [i for _, i in best]
            found["score"] += [-s for s, _ in best]
    return pa.table(found, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", embedding: str = "embedding", limit: int = 8000
) -> DataFrame:
    """The k nearest vectors of every query by inner product: (query_id, rank, vec_id, score).

    `queries` has the same columns as `vectors`. A query is not its own neighbour; equal scores go by the
    smaller id. The partitions are learned from about `limit` vectors; every vector is indexed. Rows that
    repeat an id and a vector count once.
    """
    rows = usable(vectors, vec_id, embedding)
    # Equal vectors are one entry. Only their k + 1 smallest ids can ever be among the k nearest.
    order = Window.partitionBy("vector").orderBy("id")
    first = rows.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
    entries = stored(first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "entries")
    total = entries.count()
    sample = bounded_sample(entries.withColumn("key", F.col("ids")[0]), "key", limit).select("vector").toArrow()
    sample = _matrix(sample["vector"].combine_chunks()) if len(sample) else np.zeros((0, 0), np.float32)
    sample /= np.maximum(np.linalg.norm(sample, axis=1, keepdims=True), 1e-30)
    parts = max(1, min(round(total / PART_SIZE), len(sample) // PART_SAMPLE))
    model = fit(sample, parts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                part = _chances(_matrix(batch.column("vector")), model).argmax(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(part)], names=["vector", "ids", "part"])

    placed = stored(entries.mapInArrow(place, "vector array<double>, ids array<long>, part long"), "placed")
    sizes = np.zeros(parts, int)
    for r in placed.groupBy("part").count().collect():
        sizes[r.part] = r["count"]
    asked = stored(usable(queries, vec_id, embedding).distinct(), "queries")
    query_blocks = max(1, round(asked.count() / (parts * BLOCK / 10)))
    candidate_blocks = np.maximum(1, -(-sizes // BLOCK))

    # Of `parts` visits, so many come first that neither they nor the later ones pass on many rows.
    early = int(np.ceil(parts**0.5))

    def route(first: int, last: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    chance = _chances(_matrix(batch.column("vector")), model)
                    best = np.argsort(-chance, axis=1)
                    held, seen = np.cumsum(np.take_along_axis(chance, best, 1), axis=1), np.cumsum(sizes[best], axis=1)
                    needed = 1 + ((held < SURE) | (seen < ENOUGH)).sum(axis=1).clip(max=parts - 1)
                    visits = [b[first : min(n, last)] for b, n in zip(best, needed)]
                    row = pa.array(np.repeat(np.arange(len(best)), [len(v) for v in visits]))
                    columns = [batch.column(c).take(row) for c in ("id", "vector", "least")]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(np.concatenate(visits))], names=["id", "vector", "least", "part"])

        return run

    counts = F.array(*(F.lit(int(n)) for n in candidate_blocks))[F.col("part").cast("int")]
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    dealt = placed.withColumn("c", F.pmod(F.xxhash64("vector"), counts).cast("int")).withColumn("q", every(F.lit(query_blocks)))
    keys = ["part", "c", "q"]

    def visit(asked: DataFrame, first: int, last: int) -> DataFrame:
        routed = asked.mapInArrow(route(first, last), "id long, vector array<double>, least double, part long")
        routed = routed.withColumn("q", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")).withColumn("c", every(counts))
        run = lambda asked, known: search(asked, known, k)
        return routed.groupBy(*keys).cogroup(dealt.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score double")

    def ranked(found: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    found = ranked(visit(asked.withColumn("least", F.lit(float("-inf"))), 0, early))
    if early < parts:
        found = stored(found, "found")
        least = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
        asked = asked.join(least, "id", "left").select("id", "vector", F.coalesce("least", F.lit(float("-inf"))).alias("least"))
        found = ranked(found.drop("rank").union(visit(asked, early, parts)))
    return found.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
