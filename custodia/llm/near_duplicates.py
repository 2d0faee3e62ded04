"""Near-duplicate documents by HyperMinHash.

A document's set of word shingles is hashed once. The top bits of a hash choose one of 128 buckets;
of the smallest hash in each bucket only the count of leading zeros and ten mantissa bits are kept.
Four such registers make one band, a 64-bit integer. Documents that agree in a band are candidates;
the share of equal registers, corrected for chance collisions, estimates their Jaccard similarity and
drops clear misses; the rest are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.linking import broadcast_if_small, components, crowded, star_pairs
from custodia.llm.words import mix, shingle_sets
from custodia.sources.tables import stored

BUCKET_BITS = 7
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Documents of one side of a block that is compared pair by pair within a task.
BLOCK = 1000
# The estimate's standard error is below 0.045; candidates this far under the threshold are dropped.
ESTIMATE_MARGIN = 0.25


def registers(hashes: np.ndarray) -> np.ndarray:
    """Leading zeros (6 bits) and mantissa (10 bits) of hashes without their bucket bits."""
    fraction, exponent = np.frexp((hashes << np.uint64(BUCKET_BITS)).astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint16)
    mantissa = (fraction * (2 << MANTISSA_BITS)).astype(np.uint16) & np.uint16((1 << MANTISSA_BITS) - 1)
    return zeros << np.uint16(MANTISSA_BITS) | mantissa


# For each bucket, the order in which it looks for another one to copy from while it is empty.
_DONORS = np.argsort(mix(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), axis=1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The 128 registers of one sorted set of shingle hashes, which may not be empty.

    A bucket without hashes copies a filled one in an order of its own, so that small sets agree in
    each register with the same chance as large ones.
    """
    bucket = (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    out, filled = np.zeros(BUCKETS, np.uint16), np.zeros(BUCKETS, bool)
    out[bucket[first]] = registers(shingles[first])
    filled[bucket[first]] = True
    if len(first) < BUCKETS:
        own = np.arange(BUCKETS)
        out = out[np.where(filled, own, _DONORS[own, filled[_DONORS].argmax(axis=1)])]
    return out


def chance_of_collision(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """How often a register of two disjoint sets of n and m shingles is equal by chance.

    The smallest hash of a bucket is about exponentially distributed. Two such values fall into the
    same cell (octave and mantissa) with the product of their densities times the cell's width,
    summed over the octaves.
    """
    a, b = np.maximum(n, BUCKETS)[:, None] / BUCKETS, np.maximum(m, BUCKETS)[:, None] / BUCKETS
    high = 0.5 ** np.arange(40)[None, :]
    width = high / 2 / (1 << MANTISSA_BITS)
    return (a * b / (a + b) * (np.exp(-(a + b) * high / 2) - np.exp(-(a + b) * high)) * width).sum(axis=1)


def estimated_jaccard(left: np.ndarray, right: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the registers (one row per pair) and the sizes of both sets."""
    expected = chance_of_collision(n, m)
    return np.clip(((left == right).mean(axis=1) - expected) / (1 - expected), 0, 1)


def signatures(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """Per row: node (its id), the size of its shingle set, a 128-bit hash of the set, and its bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, low, high, bands = [], [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                scrambled = mix(shingles)
                low.append(scrambled.sum(dtype=np.uint64))
                high.append(mix(scrambled ^ shingles).sum(dtype=np.uint64))
                bands.append(signature(shingles).view(np.int64).tolist() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(counts, pa.int64()),
                    pa.array(np.array(low, np.uint64).view(np.int64)),
                    pa.array(np.array(high, np.uint64).view(np.int64)),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["node", "n_shingles", "low", "high", "bands"],
            )

    return docs.select(F.col(doc_id).cast("long"), F.col(text).cast("string")).mapInArrow(
        run, "node long, n_shingles long, low long, high long, bands array<long>"
    )


def promising(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose estimated similarity is not clearly below the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (
                    batch.column(c).flatten().to_numpy().view(np.uint16).reshape(-1, BUCKETS) for c in ("bands_a", "bands_b")
                )
                n, m = (batch.column(c).to_numpy() for c in ("n_a", "n_b"))
                near = estimated_jaccard(left, right, n, m) >= threshold - ESTIMATE_MARGIN
                yield batch.select(["a", "b"]).filter(pa.array(near))

    side = lambda x: sets.select(
        F.col("node").alias(x), F.col("bands").alias(f"bands_{x}"), F.col("n_shingles").alias(f"n_{x}")
    )
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold; texts: (node, text)."""
    percent = round(threshold * 100)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared) and shared > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda x: texts.select(F.col("node").alias(x), F.col("text").alias(f"text_{x}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def blocks(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """Deal out what the star pairs left open: (group, i, j, node, component, open).

    `groups` (node, component) joins all candidates, `labels` (node, component) those confirmed so far. A
    group whose nodes are all linked needs nothing more. Otherwise the nodes outside its largest linked
    component are compared with the whole group, in tasks of at most about BLOCK nodes a side.
    """
    known = groups.withColumnRenamed("component", "group").join(labels, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    parts = known.groupBy("group", "component").agg(F.count("*").alias("n"))
    largest = F.max(F.struct("n", "component"))
    mixed = parts.groupBy("group").agg(largest.alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts"))
    mixed = mixed.where("parts > 1").select(
        "group", F.col("main.component").alias("main"),
        F.ceil(F.col("n") / BLOCK).alias("all_blocks"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("open_blocks"),
    )
    known = known.join(mixed, "group")
    place = lambda count: F.pmod(F.xxhash64("node"), count)
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = known.where("component != main").select(
        "group", place(F.col("open_blocks")).alias("i"), each("all_blocks").alias("j"), "node", "component", F.lit(True).alias("open")
    )
    right = known.select(
        "group", each("open_blocks").alias("i"), place(F.col("all_blocks")).alias("j"), "node", "component", F.lit(False).alias("open")
    )
    return left.union(right)


def block_links(dealt: DataFrame, texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """Links (a, b) between different components, found by comparing each task's open nodes with all others.

    Of the links within a task only those are returned that join two components, as the others change nothing.
    """
    percent = round(threshold * 100)

    def compare(rows: pa.Table) -> pa.Table:
        sets = [x for chunk in rows.column("text").chunks for x in shingle_sets(chunk, size)]
        node, component, left = (rows.column(c).to_numpy() for c in ("node", "component", "open"))
        marks, sizes = np.array([signature(x) for x in sets]), np.array([len(x) for x in sets])
        component, right, found = component.copy(), np.flatnonzero(~left), []
        for i in np.flatnonzero(left):
            near = estimated_jaccard(marks[right], marks[i], sizes[right], sizes[i : i + 1]) >= threshold - ESTIMATE_MARGIN
            for j in right[near & (component[right] != component[i])]:
                if component[i] != component[j]:
                    shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                    if 100 * shared >= percent * (sizes[i] + sizes[j] - shared):
                        found.append((min(node[i], node[j]), max(node[i], node[j])))
                        component[component == component[j]] = component[i]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return dealt.join(texts, "node").groupBy("group", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Group documents whose sets of `size`-word shingles have a Jaccard similarity of `threshold` or more.

    Returns per row of `docs`: node (the id), n_shingles, component_id (the smallest id that is
    reachable over links, itself included) and kept (true for one id of each component).

    A text with fewer words counts as one shingle. A text without words, or null, is linked with
    nothing. Rows that repeat an id are one document. Rows with a null id are compared by equal sets
    only: they are dropped if a document with an id has the same set, else kept with a null component.
    """
    rows = stored(signatures(docs, doc_id, text, size), "signatures")
    filled = rows.where("n_shingles > 0 and node is not null")
    # Documents with equal sets are one node from here on, however many they are.
    sets = stored(
        filled.groupBy("low", "high").agg(
            F.min("node").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
        ),
        "sets",
    )
    members = sets.select("node", F.posexplode("bands").alias("band", "value")).select(
        "node", F.xxhash64("band", "value").alias("bucket")
    )
    candidates = stored(star_pairs(crowded(members)), "candidates")
    near = stored(promising(candidates, sets, threshold), "pairs")
    involved = stored(candidates.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "involved")
    texts = docs.select(F.col(doc_id).cast("long").alias("node"), F.col(text).cast("string").alias("text"))
    # A repeated id may come with several texts; its node stands for all of them.
    texts = stored(texts.join(broadcast_if_small(involved), "node", "left_semi"), "texts")
    links = stored(confirmed(near, texts, size, threshold), "links")
    dealt = stored(blocks(components(candidates), components(links)), "blocks")
    labels = components(links.union(block_links(dealt, texts, size, threshold)))
    named = sets.select("low", "high", "node").join(labels, "node", "left")
    named = named.select("low", "high", F.coalesce("component", "node").alias("component_id"))
    alone = F.when(F.col("n_shingles") == 0, F.col("node"))
    return (
        rows.select("node", "n_shingles", "low", "high")
        .join(named, ["low", "high"], "left")
        .withColumn("component_id", F.coalesce(alone, "component_id", "node"))
        .select(
            "node", "n_shingles", "component_id",
            (F.col("component_id").isNull() | F.col("node").eqNullSafe(F.col("component_id"))).alias("kept"),
        )
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one that stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs).select(F.col("node").alias("doc_id"), "n_shingles", "component_id", "kept")
