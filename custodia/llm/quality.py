"""Document quality from a linear-chain conditional random field over its lines.

Every line is good or bad. The field scores a line by its own features, those of the lines before and after
it, and the step from the line before. Forward-backward gives each line's chance of being good; weighted by
length these make the document's share of good text, from which its quality is read off.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.llm.training import held_out, labelled_sample
from custodia.llm.words import VISIBLE, mix, text_slices, word_hashes

LINE_FEATURES = (
    "capitals", "marks", "signs", "bars", "digits", "doubled_words", "repeated_words", "word_length", "words", "ends_open", "empty",
)
# Longer documents are not learned from.
MOST_LINES = 5000


def _bytes(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), [ord(c) for c in characters])


_CAPITALS, _DIGITS = _bytes("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes("0123456789")
_MARKS, _SIGNS, _BARS, _ENDS = _bytes("!?"), _bytes("#$%&*@^~=+<>{}[]\\"), _bytes("|\t"), _bytes(".!?:;\"')")


class Model(NamedTuple):
    """Weights of a good line's features, of the step between lines (2 x 2), and of the final reading."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    reading: np.ndarray


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, the lines' sizes in bytes, and each text's first line."""
    ends = np.union1d(np.flatnonzero(data == 0x0A) + 1, offsets)
    ends = ends if len(ends) > 1 else np.array([0, 0])
    first = np.searchsorted(ends, offsets)
    size = np.diff(ends)
    words, bounds = word_hashes(data, ends, VISIBLE)
    count, line = np.diff(bounds), np.repeat(np.arange(len(size)), np.diff(bounds))
    doubled = (words[1:] == words[:-1]) & (line[1:] == line[:-1])
    _, kept = np.unique(mix(words + line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    per_word = lambda values: values / np.maximum(count, 1)
    sums = lambda table: np.diff(np.concatenate([[0], np.cumsum(table[data])])[ends])
    share = lambda table: sums(table) / np.maximum(size, 1)
    last = data[np.maximum(ends[1:] - 2, 0)] if len(data) else np.zeros(len(size), np.uint8)
    own = np.column_stack([
        share(_CAPITALS), share(_MARKS), share(_SIGNS), share(_BARS), share(_DIGITS),
        per_word(np.bincount(line[1:][doubled], minlength=len(size))),
        1 - np.where(count, per_word(np.bincount(line[kept], minlength=len(size))), 1),
        np.minimum(per_word(size), 30), np.log1p(count), ~_ENDS[last], count == 0,
    ]).astype(float)
    # Neighbours within the same text; at its ends a line stands for its own neighbour.
    before, after = np.arange(len(size)) - 1, np.arange(len(size)) + 1
    starts, stops = first[:-1][first[:-1] < first[1:]], first[1:][first[:-1] < first[1:]] - 1
    before[starts], after[stops] = starts, stops
    return np.column_stack([own, own[before % len(own)], own[after % len(own)]]), size, first


def forward_backward(good: np.ndarray, steps: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance of being good, and of each step (bad or good to bad or good) from the line before.

    `good` has the lines' scores for being good; `first` each text's first line and the end. All texts go
    forward together, one line at a time.
    """
    length, order = np.diff(first), np.argsort(-np.diff(first), kind="stable")
    alive = [order[: np.searchsorted(-length[order], -t, side="left")] for t in range(int(length.max(initial=0)))]
    score = np.column_stack([np.zeros(len(good)), good])
    ahead, back = score.copy(), np.zeros_like(score)
    for t, texts in enumerate(alive[1:], 1):
        at = first[texts] + t
        ahead[at] += np.logaddexp(*(ahead[at - 1, i, None] + steps[i] for i in (0, 1)))
    for t in range(len(alive) - 1, 0, -1):
        at = first[alive[t]] + t
        seen = score[at] + back[at]
        back[at - 1] = np.logaddexp(*(seen[:, j, None] + steps[:, j] for j in (0, 1)))
    both = ahead + back
    total = np.logaddexp(both[:, 0], both[:, 1])
    inner = np.ones(len(good), bool)
    inner[first[:-1][length > 0]] = False
    at = np.flatnonzero(inner)
    pairs = ahead[at - 1, :, None] + steps[None] + (score + back)[at, None, :]
    return np.exp(both[:, 1] - total), np.exp(pairs - total[at, None, None])


def shares(chance: np.ndarray, size: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The share of good text per document, weighted by the lines' sizes; half for an empty one."""
    sums = lambda v: np.diff(np.concatenate([[0], np.cumsum(v)])[first])
    return np.where(sums(size) > 0, sums(chance * size) / np.maximum(sums(size), 1), 0.5)


def _reading(share: np.ndarray) -> np.ndarray:
    logit = np.log((share + 0.01) / (1.01 - share))
    return np.column_stack([np.ones(len(share)), share, logit])


def _climb(gradient, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Gradient ascent with a step of its own for every weight (Adam)."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x += rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    return x


def fit(features: np.ndarray, size: np.ndarray, first: np.ndarray, label: np.ndarray, rounds: int = 3) -> Model:
    """Learn from documents that are labelled as a whole.

    All lines begin with their document's label. After each round the lines of bad documents that look good to
    the field count as good, so that it learns what bad lines have in common.
    """
    centre, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = np.column_stack([np.ones(len(features)), (features - centre) / scale])
    of_document = np.repeat(label, np.diff(first))
    target, n = of_document.astype(float), len(x)
    weights = np.zeros(x.shape[1] + 4)
    inner = np.ones(n, bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    for _ in range(rounds):
        seen = np.stack([1 - target, target], axis=1)
        steps_seen = np.einsum("ni,nj->ij", seen[at - 1], seen[at])

        def gradient(w: np.ndarray) -> np.ndarray:
            chance, pairs = forward_backward(x @ w[:-4], w[-4:].reshape(2, 2), first)
            pull = np.concatenate([x.T @ (target - chance), (steps_seen - pairs.sum(axis=0)).ravel()])
            return pull / n - 1e-3 * w

        weights = _climb(gradient, weights, 80, 0.1)
        chance, _ = forward_backward(x @ weights[:-4], weights[-4:].reshape(2, 2), first)
        target = np.where(of_document > 0.5, 1.0, (chance > 0.5).astype(float))
    share = _reading(shares(chance, size, first))
    reading = _climb(lambda w: share.T @ (label - 1 / (1 + np.exp(-share @ w))) / len(label) - 1e-4 * w, np.zeros(3), 500, 0.1)
    return Model(centre, scale, weights[:-4], weights[-4:].reshape(2, 2), reading)


def fit_documents(docs: DataFrame, labels: DataFrame, limit: int = 4000) -> Model | float:
    """A model from at most about `limit` labelled documents outside the held-out fold.

    With labels of one kind only, or none, the share of good ones.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for _, data, offsets in text_slices(batch.column("text")):
                found, size, first = line_features(data, offsets)
                for a, b in zip(first[:-1], first[1:]):
                    label = batch.column("label")[row].as_py()
                    row += 1
                    if a < b <= a + MOST_LINES:
                        yield pa.RecordBatch.from_pydict({"label": [label], "lines": [found[a:b].tobytes()], "size": [size[a:b].tobytes()]})

    sample = labelled_sample(docs, labels, "doc_id", "text", "quality", limit)
    rows = sample.mapInArrow(run, "label double, lines binary, size binary").toArrow().to_pydict()
    label = np.array(rows["label"], float)
    if len(set(rows["label"])) < 2:
        return float(label.mean()) if len(label) else 0.5
    size = [np.frombuffer(s, np.int64) for s in rows["size"]]
    features = np.frombuffer(b"".join(rows["lines"]), float).reshape(-1, 3 * len(LINE_FEATURES))
    return fit(features, np.concatenate(size), np.cumsum([0, *map(len, size)]), label)


def score_texts(column: pa.Array, model: Model | float) -> np.ndarray:
    """How likely each text is good, from 0 to 1."""
    if isinstance(model, float):
        return np.full(len(column), model)
    out = [np.zeros(0)]
    for _, data, offsets in text_slices(column):
        features, size, first = line_features(data, offsets)
        x = (features - model.centre) / model.scale
        chance, _ = forward_backward(model.weights[0] + x @ model.weights[1:], model.steps, first)
        out.append(1 / (1 + np.exp(-_reading(shares(chance, size, first)) @ model.reading)))
    return np.concatenate(out)


def score(docs: DataFrame, model: Model | float, text: str = "text") -> DataFrame:
    """`docs` as a column `doc`, with score. An empty text or null counts as half good."""
    rows = docs.select(F.struct("*").alias("doc"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([T.StructField("doc", rows.schema["doc"].dataType), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(score_texts(batch.column("text"), model))], names=schema.names)

    return rows.mapInArrow(run, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = score(docs, fit_documents(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return found.select("doc.doc_id", held_out("doc.doc_id", 5).alias("held_out"), "score", predicted)
