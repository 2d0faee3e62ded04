"""K-means over whole-number vectors that skips most distances without changing any result.

Every vector keeps its distances to all centroids from the last time that they were computed, and the number of that
round. All earlier centroids are kept too. A stored distance can have changed by at most the distance between a
centroid's place then and now: the length of its whole displacement, which is shorter than the sum of its moves. Only
if these bounds no longer prove a vector's cluster are its distances computed again, in whole numbers.

Vectors are held in blocks, a row for each, so that one round is one pass over a table. With the blocks go the
changes that they make to the clusters' sums; only these, k x dimensions numbers, are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import words
from custodia.sources.tables import discard, stored

# Larger components would leave no room for exact squares; up to the second limit, floating-point products are exact.
_LARGEST, _EXACT = 1 << 26, 1 << 20
# Rounding of the stored distances and bounds, as a share of them.
_ROUNDING = 1e-12
_BLOCK = "ids array<{id}>, size int, vectors binary, cluster binary, scanned binary, distances binary, changes binary, rescanned int"


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows to all centroids."""
    if max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) < _EXACT:
        x, c = x.astype(float), centroids.astype(float)
        return ((x**2).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c**2).sum(axis=1)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def usable(vectors: DataFrame, vec_id: str, embedding: str, size: int, steps: int) -> DataFrame:
    """(id, vector) of the rows with exactly `size` components, none of them null, non-finite or huge."""
    rows = vectors.select(F.col(vec_id).alias("id"), F.col(embedding).cast("array<double>").alias("vector"))
    small = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < _LARGEST / steps)
    return rows.where((F.size("vector") == size) & F.forall("vector", small))


def _whole(column: pa.Array, steps: int) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.floor(values * steps).astype(np.int64)


def first_centroids(rows: DataFrame, k: int, seed: int, steps: int) -> np.ndarray:
    """The k vectors whose ids have the smallest hashes with `seed`; equal ids go by their vectors."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    first = rows.orderBy(F.sha2(name, 256), "vector").limit(k).select("vector").toArrow()
    return _whole(first["vector"].combine_chunks(), steps) if len(first) else np.zeros((0, 0), np.int64)


def certain(distances: np.ndarray, moved: np.ndarray, cluster: np.ndarray) -> np.ndarray:
    """Which vectors surely still have the nearest centroid they had.

    `distances` are those of the last scan, `moved` how far every centroid has gone since then.
    """
    own, row = cluster[:, None], np.arange(len(cluster))
    farthest = np.take_along_axis(distances + moved, own, 1)[:, 0]
    nearest = distances - moved
    nearest[row, cluster] = np.inf
    return farthest * (1 + _ROUNDING) + _ROUNDING < nearest.min(axis=1) * (1 - _ROUNDING)


def assign_blocks(blocks: DataFrame, history: np.ndarray, kind: str) -> DataFrame:
    """One round over all blocks: every vector's nearest of the newest centroids, `history[-1]`."""
    now, k = len(history) - 1, history.shape[1]
    moved = np.sqrt(((history - history[-1]).astype(float) ** 2).sum(axis=2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            block = {name: batch.column(name)[0].as_py() for name in ("size", "vectors", "cluster", "scanned", "distances")}
            x = np.frombuffer(block["vectors"], np.int32).reshape(block["size"], -1).astype(np.int64)
            old = np.frombuffer(block["cluster"], np.int32)
            if now:
                cluster, scanned = old.copy(), np.frombuffer(block["scanned"], np.int32).copy()
                distances = np.frombuffer(block["distances"], float).reshape(-1, k).copy()
                again = np.flatnonzero(~certain(distances, moved[scanned], cluster))
            else:
                cluster, scanned = np.full(len(x), -1, np.int32), np.zeros(len(x), np.int32)
                distances, again = np.zeros((len(x), k)), np.arange(len(x))
            exact = squared_distances(x[again], history[-1])
            cluster[again], scanned[again], distances[again] = exact.argmin(axis=1), now, np.sqrt(exact)
            # What each cluster gains and loses: its number of vectors, then their sum.
            changes, both = np.zeros((k, x.shape[1] + 1), np.int64), np.column_stack([np.ones(len(x), np.int64), x])
            moves = again if not now else again[cluster[again] != old[again]]
            np.add.at(changes, cluster[moves], both[moves])
            if now:
                np.subtract.at(changes, old[moves], both[moves])
            new = [cluster.tobytes(), scanned.tobytes(), distances.tobytes(), changes.tobytes()]
            columns = [batch.column("ids"), batch.column("size"), batch.column("vectors"), *(pa.array([b]) for b in new)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([len(again)], pa.int32())], names=names)

    schema = _BLOCK.format(id=kind)
    names = [part.strip().split(" ")[0] for part in schema.split(", ")]
    return blocks.mapInArrow(run, schema)


def added_changes(blocks: DataFrame, k: int, size: int) -> np.ndarray:
    """The sum of all blocks' changes: for each cluster its vectors, then their sum per dimension, as Python integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(k * (size + 1), np.int64)
        for batch in batches:
            for changes in batch.column(0):
                total += np.frombuffer(changes.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"cell": np.arange(len(total)), "change": total})

    cells = blocks.select("changes").mapInArrow(run, "cell long, change long")
    found = cells.groupBy("cell").agg(F.sum(F.col("change").cast("decimal(38,0)")).alias("change")).collect()
    total = np.zeros(k * (size + 1), object)
    for r in found:
        total[r.cell] = int(r.change)
    return total.reshape(k, size + 1)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, size: int = 64, seed: int = 3, steps: int = 1024,
    vec_id: str = "vec_id", embedding: str = "embedding",
) -> tuple[DataFrame, np.ndarray, list[int]]:
    """Group vectors around k centroids: (id, cluster, distance), the final centroids, and distance scans per round.

    Components are whole steps of 1 / `steps`, rounded down, so sums, means (rounded down) and the squared `distance`
    are exact and do not depend on how the rows are dealt. Every round assigns each vector to the nearest centroid, the
    smaller number if two are equally near, and moves every centroid to its vectors' mean; one without vectors stays.
    After the last round all are assigned once more. `usable` says which rows take part; repeated rows count each
    time. With fewer vectors than k there are as many centroids as vectors.
    """
    rows = usable(vectors, vec_id, embedding, size, steps)
    kind = rows.schema["id"].dataType.simpleString()
    centroids = first_centroids(rows, k, seed, steps)
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], f"id {kind}, cluster int, distance long"), centroids, []
    k, history, scans = len(centroids), centroids[None], []

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.smaller(batches, 4000):
            if batch.num_rows:
                ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("id"))
                x = _whole(batch.column("vector"), steps).astype(np.int32).tobytes()
                empty = pa.array([b""])
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([batch.num_rows], pa.int32()), pa.array([x]), *[empty] * 4, pa.array([0], pa.int32())],
                    names=["ids", "size", "vectors", "cluster", "scanned", "distances", "changes", "rescanned"],
                )

    blocks, totals = rows.mapInArrow(pack, _BLOCK.format(id=kind)), np.zeros((k, size + 1), object)
    for number in range(rounds + 1):
        # The stored round replaces the one before: a lost task reads it again instead of repeating all rounds.
        new = stored(assign_blocks(blocks, history, kind), "clusters")
        scans.append(new.agg(F.sum("rescanned")).first()[0])
        if number:
            discard(blocks)
        blocks = new
        if number == rounds:
            break
        totals = totals + added_changes(blocks, k, size)
        means = [[s // t[0] for s in t[1:]] if t[0] else old for t, old in zip(totals.tolist(), history[-1].tolist())]
        history = np.concatenate([history, np.array(means, np.int64)[None]])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            x = np.frombuffer(batch.column("vectors")[0].as_buffer(), np.int32).reshape(-1, size).astype(np.int64)
            cluster = np.frombuffer(batch.column("cluster")[0].as_buffer(), np.int32)
            distance = ((x - history[-1][cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("ids").flatten(), pa.array(cluster), pa.array(distance)], names=["id", "cluster", "distance"]
            )

    found = blocks.select("ids", "vectors", "cluster").mapInArrow(unpack, f"id {kind}, cluster int, distance long")
    return found, history[-1], scans


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table `embeddings` in eight clusters, with their inertia and a digest of each final centroid."""
    found, centroids, _ = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    sums = {r.cluster: int(r.s) for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    inertia = F.array(*(F.lit(sums.get(c, 0)) for c in range(len(centroids)))).cast("array<long>")
    digests = F.array(*(F.lit(hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for c in centroids.tolist()))
    return found.select(
        F.col("id").alias("vec_id"), "cluster", "distance", inertia[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"), digests.cast("array<string>")[F.col("cluster")].alias("centroid_sha256"),
    )
