"""Language-model scores from word and word-pair counts of the training documents.

Counts of single words are exact. Those of word pairs are kept in a log-frequency Bloom filter: a pair seen c
times is entered once for every power of two up to c, and probing one level after another gives the largest of these
powers back. Pairs and words travel as packed arrays, dealt by ranges of their hashes.

No task holds the whole vocabulary or filter. The documents are dealt to blocks, and each block asks every range for
the counts of its own distinct words and pairs. What is stored and sent thus grows with the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm.training import held_out
from custodia.llm.words import mix, smaller, text_slices, word_hashes
from custodia.sources.tables import stored

# The word that ends every text, and stands before its first word.
END = np.uint64(0x5555AAAA5555AAAA)
# Text whose pairs share a range of hashes, text that is scored in one task, and rows worked on at once.
SPAN_BYTES, BLOCK_BYTES, ROWS_AT_ONCE = 8 << 20, 4 << 20, 1000
NEAR_IDS = 1000
BITS_PER_ENTRY, PROBES = 12, 8
# A range's filter stays below this, as it is smaller than the text that it comes from.
MOST_FILTER_BYTES = 64 << 20
# A context counts this many times more, spread over all words by their own frequency.
SMOOTHING = 200.0

PACKED = "kind int, span int, keys binary, counts binary"
TYPES = {"kind": pa.int32(), "span": pa.int32(), "block": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}


class Filter(NamedTuple):
    """The bits of the ranges `first` to `last`, the byte where each range begins, and its number of bits."""

    first: int
    last: int
    data: np.ndarray
    starts: np.ndarray
    bits: np.ndarray


def pack(keys: np.ndarray) -> bytes:
    """Sorted 64-bit keys byte plane by byte plane, which compresses well as neighbours share high bytes."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<u8").ravel()


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text's ending with END, and where each text begins."""
    words, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, data, offsets in text_slices(column):
        found, bounds = word_hashes(data, offsets)
        words.append(np.insert(found, bounds[1:], END))
        sizes.append(np.diff(bounds) + 1)
    return np.concatenate(words), np.cumsum(np.concatenate(sizes))


def pairs(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The hash of each word with the one before it."""
    before = np.concatenate([[END], words[:-1]]).astype(np.uint64)
    before[firsts[:-1]] = END
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + words)


def spans_of(keys: np.ndarray, spans: int) -> np.ndarray:
    """The range of each hash among `spans` even ones."""
    return ((keys >> np.uint64(32)) * np.uint64(spans) >> np.uint64(32)).astype(np.int64)


def _cut(keys: np.ndarray, spans: int) -> Iterator[tuple[int, slice]]:
    """Each range that sorted keys fall into, with their places."""
    bounds = np.searchsorted(spans_of(keys, spans), np.arange(spans + 1))
    return ((span, slice(a, b)) for span, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b)


def _batch(rows: list[tuple], *names: str) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(v, TYPES[n]) for n, v in zip(names, columns)], names=list(names))


def _sums(keys: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their total counts."""
    keys = np.concatenate([np.zeros(0, np.uint64), *map(unpack, keys)])
    counts = np.concatenate([np.zeros(0, np.uint64), *map(unpack, counts)]).astype(np.int64)
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def count(texts: DataFrame, spans: int) -> DataFrame:
    """Per range of hashes, the total counts of its words (kind 1), and the filter of its pairs' counts (kind 2).

    Both are packed; a filter stands in `counts`, without keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches, ROWS_AT_ONCE):
            words, firsts = tokens(batch.column("text"))
            for kind, own in ((1, words), (2, pairs(words, firsts))):
                keys, counts = np.unique(own, return_counts=True)
                rows = [(kind, span, pack(keys[at]), pack(counts[at])) for span, at in _cut(keys, spans)]
                yield _batch(rows, "kind", "span", "keys", "counts")

    def merge(rows: pa.Table) -> pa.Table:
        keys, counts = _sums(rows["keys"].to_pylist(), rows["counts"].to_pylist())
        kind, span = rows["kind"][0].as_py(), rows["span"][0].as_py()
        row = (kind, span, pack(keys), counts.tobytes()) if kind == 1 else (kind, span, b"", filter_bits(keys, counts).tobytes())
        return pa.Table.from_batches([_batch([row], "kind", "span", "keys", "counts")])

    return texts.mapInArrow(run, PACKED).groupBy("kind", "span").applyInArrow(merge, PACKED)


def positions(keys: np.ndarray, level: int, bits: np.ndarray | int) -> Iterator[np.ndarray]:
    """The bits that stand for a key at one level."""
    step = mix(keys + np.uint64(level * 0xD1B54A32D192ED03 % (1 << 64)))
    for probe in range(PROBES):
        yield (mix(step + np.uint64(probe)) % np.asarray(bits, np.uint64)).astype(np.int64)


def filter_bits(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The Bloom filter of one range, as bytes."""
    levels = np.frexp(counts)[1]
    bits = np.zeros(8 * max(1, int(levels.sum()) * BITS_PER_ENTRY // 8), bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for position in positions(keys[levels >= level], level, len(bits)):
            bits[position] = True
    return np.packbits(bits, bitorder="little")


def pair_counts(keys: np.ndarray, span: np.ndarray, known: Filter) -> np.ndarray:
    """What the filter remembers of each pair's count: the largest power of two up to it, or 0."""
    starts, bits = known.starts[span - known.first] * 8, known.bits[span - known.first]
    reached, still = np.zeros(len(keys)), np.flatnonzero(bits)
    for level in range(1, 64):
        hit = np.ones(len(still), bool)
        for position in positions(keys[still], level, bits[still]):
            at = starts[still] + position
            hit &= (known.data[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        still = still[hit]
        if not len(still):
            break
        reached[still] = level
    return np.where(reached > 0, 2.0 ** (reached - 1), 0.0)


def smoothed(pair: np.ndarray, before: np.ndarray, single: np.ndarray) -> np.ndarray:
    """The probability of a word after another: `pair` times seen after it, of `before` times, and `single` on its own.

    As remembered counts never exceed the true ones, the probabilities after a word add up to at most 1, but for the
    few pairs that the filter takes for others.
    """
    return (pair + SMOOTHING * single) / (before + SMOOTHING)


def compressed(rows: DataFrame) -> DataFrame:
    """The texts of each block with their ids, as small Arrow streams: (block, rows). They take half the room of plain texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in smaller(batches, ROWS_AT_ONCE):
            block = batch.column("block").to_numpy()
            for number in np.unique(block):
                own = batch.select(["doc_id", "text"]).filter(pa.array(block == number))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, own.schema, options=options) as stream:
                    stream.write_batch(own)
                yield pa.RecordBatch.from_pydict({"block": pa.array([number], pa.int32()), "rows": [sink.getvalue().to_pybytes()]})

    return rows.select("block", "doc_id", "text").mapInArrow(run, "block int, rows binary")


def known_counts(rows: DataFrame, counted: DataFrame, spans: int) -> DataFrame:
    """What `counted` knows of the distinct words (kind 1) and pairs (kind 2) of each block: (block, kind, span, counts).

    The packed counts stand in the order of the block's own sorted keys, which therefore need not be sent back.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches, ROWS_AT_ONCE):
            words, firsts = tokens(batch.column("text"))
            block = batch.column("block").to_numpy()
            of_word = np.repeat(block, np.diff(firsts))
            for kind, own in ((1, words), (2, pairs(words, firsts))):
                for number in np.unique(block):
                    keys = np.unique(own[of_word == number])
                    yield _batch([(kind, span, number, pack(keys[at])) for span, at in _cut(keys, spans)], "kind", "span", "block", "keys")

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        questions: dict[int, list[np.ndarray]] = {}
        for block, keys in zip(asked["block"].to_pylist(), asked["keys"].to_pylist()):
            questions.setdefault(block, []).append(unpack(keys))
        wanted = [np.unique(np.concatenate(keys)) for keys in questions.values()]
        ends = np.cumsum([0, *map(len, wanted)])
        counts = _look_up(np.concatenate([np.zeros(0, np.uint64), *wanted]), known)
        kind, span = ((asked if len(asked) else known)[name][0].as_py() for name in ("kind", "span"))
        rows = [(block, kind, span, pack(counts[a:b])) for block, a, b in zip(questions, ends, ends[1:])]
        return pa.Table.from_batches([_batch(rows, "block", "kind", "span", "counts")])

    asked = rows.select("block", "text").mapInArrow(ask, "kind int, span int, block int, keys binary")
    both = asked.groupBy("kind", "span").cogroup(counted.groupBy("kind", "span"))
    return both.applyInArrow(answer, "block int, kind int, span int, counts binary")


def _look_up(wanted: np.ndarray, known: pa.Table) -> np.ndarray:
    """The count of each key in its range, exact for words and from the filter for pairs; 0 if unknown."""
    if not len(known):
        return np.zeros(len(wanted), np.uint64)
    kind, data = known["kind"][0].as_py(), known["counts"][0].as_py()
    if kind == 2:
        own = Filter(0, 0, np.frombuffer(data, np.uint8), np.zeros(1, np.int64), np.array([8 * len(data)]))
        return pair_counts(wanted, np.zeros(len(wanted), np.int64), own).astype(np.uint64)
    keys, counts = unpack(known["keys"][0].as_py()), np.frombuffer(data, "<i8")
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, counts[at], 0).astype(np.uint64)


def _counts_of(own: np.ndarray, known: pa.Table, kind: int) -> np.ndarray:
    """The counts of all keys of a block, from the answers that it got."""
    answers = sorted((s, c) for k, s, c in zip(*(known[name].to_pylist() for name in ("kind", "span", "counts"))) if k == kind)
    counts = np.concatenate([np.zeros(0, np.uint64), *(unpack(c) for _, c in answers)])
    return counts[np.unique(own, return_inverse=True)[1]].astype(float)


def score(docs: DataFrame, learn: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text of `docs` by the counts of the texts in `learn`.

    Returns per row: doc_id, n_tokens (with the end), n_known (tokens that `learn` has), train_tokens, base_score
    (by single words, adding one) and score (by pairs), both as log10 of the text's probability. A null text is
    empty, and an empty one is just its end. A null or repeated id stays as it is.
    """
    texts = learn.select(F.col(text).cast("string").alias("text"))
    size = [t.select(F.sum(F.octet_length(text))).first()[0] or 0 for t in (learn, docs)]
    spans, blocks = 1 + size[0] // min(SPAN_BYTES, MOST_FILTER_BYTES), 1 + size[1] // BLOCK_BYTES
    counted = stored(count(texts, spans), "counts")

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.frombuffer(c, "<i8") for c in batch.column("counts").to_pylist()]
            yield pa.RecordBatch.from_pydict({"n": [int(sum(c.sum() for c in counts))], "v": [sum(map(len, counts))]})

    n, v = counted.where("kind = 1").mapInArrow(total, "n long, v long").agg(F.sum("n"), F.sum("v")).first()
    n, v = n or 0, v or 0
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    # Neighbouring ids share a block: they mostly lie in one file, whose tasks then ask for each word once.
    near = F.coalesce(F.floor(F.col("doc_id") / NEAR_IDS), F.xxhash64("text"))
    rows = rows.withColumn("block", F.pmod(F.xxhash64(near), F.lit(blocks)).cast("int"))

    def run(packed: pa.Table, known: pa.Table) -> pa.Table:
        own = pa.concat_tables(pa.ipc.open_stream(r).read_all() for r in packed["rows"].to_pylist())
        words, firsts = tokens(own["text"].combine_chunks())
        seen = _counts_of(words, known, 1)
        single = (seen + 1) / (n + v + 1)
        before = np.concatenate([[0.0], seen[:-1]])
        before[firsts[:-1]] = seen[firsts[1:] - 1]  # every text ends with the word that stands before its first one
        pair = np.minimum(_counts_of(pairs(words, firsts), known, 2), np.minimum(before, seen))
        sums = lambda x: np.add.reduceat(x, firsts[:-1]) if len(own) else x
        return pa.table({
            "doc_id": own["doc_id"], "n_tokens": np.diff(firsts), "n_known": sums((seen > 0).astype(np.int64)),
            "train_tokens": np.full(len(own), n), "base_score": sums(np.log10(single)),
            "score": sums(np.log10(smoothed(pair, before, single))),
        })

    known = known_counts(rows, counted, spans)
    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return compressed(rows).groupBy("block").cogroup(known.groupBy("block")).applyInArrow(run, schema)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model that never saw those of one fold in seven."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = score(docs, docs.where(~held_out("doc_id", 7, 2)))
    return found.select("doc_id", held_out("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
