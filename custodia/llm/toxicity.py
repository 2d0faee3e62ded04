"""Toxicity by gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learned from labelled documents: words and word beginnings that toxic documents use far
more often than others. The features are densities of its entries, their nearness to words that address
somebody, and rates of capitals, punctuation and disguised words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.llm.training import held_out, labelled_sample
from custodia.llm.words import LETTERS, alphabet, hash_of, smaller, text_slices, word_hashes
from custodia.sources.tables import stored

# Words that address somebody, in several languages.
SECOND_PERSON = ("you", "your", "yours", "yourself", "tu", "te", "toi", "vous", "du", "dich", "dir", "ti", "usted")
# Characters that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# A word's beginnings of these lengths in bytes are lexicon entries of their own.
PREFIXES = (4, 5, 6)
NEAR = 5
# Rows whose features are worked out at once.
ROWS_AT_ONCE = 1000
FEATURES = ("hits", "hit_density", "strong_hits", "addressed", "capitals", "marks", "disguised", "disguised_hits", "words")

_DISGUISED = alphabet(bytes(b for b in range(0x80) if not chr(b).isalpha() and chr(b) not in DISGUISES), DISGUISES)
_SIGNS = np.isin(np.arange(256), [ord(c) for c in DISGUISES])
_CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
_MARKS = np.isin(np.arange(256), [ord(c) for c in "!?*#%&"])


class Model(NamedTuple):
    """What scoring needs: the lexicon (hash and weight of each entry), the trees and the calibration."""

    lexicon: tuple[np.ndarray, np.ndarray]
    trees: PipelineModel
    calibration: object


def learn_lexicon(sample: DataFrame, entries: int, least_documents: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The entries that separate toxic documents best: sorted hashes and the log of how much more often they occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("label").to_numpy(zero_copy_only=False) > 0.5
            for first, data, offsets in text_slices(batch.column("text")):
                whole, bounds, *parts = word_hashes(data, offsets, LETTERS, PREFIXES)
                own = [
                    np.unique(np.concatenate([x[a:b] for x in (whole, *parts)])) for a, b in zip(bounds[:-1], bounds[1:])
                ]
                if own:
                    entry, where = np.unique(np.concatenate(own), return_inverse=True)
                    of_toxic = np.repeat(toxic[first : first + len(own)], [len(x) for x in own])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(entry.view(np.int64)),
                            pa.array(np.bincount(where, of_toxic, len(entry)).astype(np.int64)),
                            pa.array(np.bincount(where, ~of_toxic, len(entry)).astype(np.int64)),
                        ],
                        names=["entry", "toxic", "other"],
                    )

    totals = sample.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, other = (float(t or 0) + 1 for t in totals)
    weight = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("other") + 0.5) / other)
    found = (
        sample.mapInArrow(run, "entry long, toxic long, other long")
        .groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where(F.col("toxic") >= least_documents)
        .withColumn("weight", weight)
        .where("weight > 1.5")
        .orderBy(F.desc(F.col("weight") * F.col("toxic")), "entry")
        .limit(entries)
        .collect()
    )
    hashes = np.array([r.entry for r in found], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.array([r.weight for r in found], float)[order]


def _weights(words: np.ndarray, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The weight of each word in the lexicon, 0 for the others."""
    hashes, weights = lexicon
    if not len(hashes):
        return np.zeros(len(words))
    at = np.minimum(np.searchsorted(hashes, words), len(hashes) - 1)
    return np.where(hashes[at] == words, weights[at], 0.0)


def text_features(column: pa.Array, lexicon: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A row of FEATURES per text; an empty text or null has zeros."""
    address = np.array(sorted(hash_of(w) for w in SECOND_PERSON), np.uint64)
    out = []
    for _, data, offsets in text_slices(column):
        whole, bounds, *parts = word_hashes(data, offsets, LETTERS, PREFIXES)
        text_of = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        count = lambda values, of=text_of: np.bincount(of, values, len(offsets) - 1)
        weight = np.max([_weights(x, lexicon) for x in (whole, *parts)], axis=0)
        hit = np.flatnonzero(weight)
        you = np.flatnonzero(np.isin(whole, address))
        near = np.zeros(len(hit), bool)
        if len(you):
            after = np.searchsorted(you, hit)
            for side in (np.maximum(after - 1, 0), np.minimum(after, len(you) - 1)):
                near |= (abs(you[side] - hit) <= NEAR) & (text_of[you[side]] == text_of[hit])
        signs = np.concatenate([[0], np.cumsum(_SIGNS[data])])
        capitals, marks = (np.concatenate([[0], np.cumsum(t[data])]) for t in (_CAPITALS, _MARKS))
        rate = lambda sums: np.diff(sums[offsets]) / np.maximum(np.diff(offsets), 1)
        # Entries that only show once digits and signs are read as letters.
        undone, undone_bounds = word_hashes(data, offsets, _DISGUISED)
        undone_of = np.repeat(np.arange(len(offsets) - 1), np.diff(undone_bounds))
        disguised = count(_weights(undone, lexicon) > 0, undone_of) - count(_weights(whole, lexicon) > 0)
        words = np.diff(bounds)
        out.append(
            np.column_stack([
                np.log1p(count(weight > 0)),
                count(weight > 0) / np.maximum(words, 1),
                np.log1p(count(weight > 3)),
                np.bincount(text_of[hit], near, len(words)) / np.maximum(words, 1),
                rate(capitals),
                rate(marks),
                rate(signs),
                np.log1p(np.maximum(disguised, 0)),
                np.log1p(words),
            ])
        )
    return np.concatenate(out) if out else np.zeros((0, len(FEATURES)))


def with_features(rows: DataFrame, lexicon: tuple[np.ndarray, np.ndarray], text: str, inside: str | None = None) -> DataFrame:
    """Add one column per feature of `text`, which is a string column or a field of the struct column `inside`.

    Null and empty texts have zeros.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in smaller(batches, ROWS_AT_ONCE):
            column = batch.column(text) if inside is None else pc.struct_field(batch.column(inside), [text])
            values = text_features(column.cast(pa.string()), lexicon)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(v) for v in values.T)], names=[*batch.schema.names, *FEATURES]
            )

    return rows.mapInArrow(run, T.StructType([*rows.schema, *(T.StructField(name, T.DoubleType()) for name in FEATURES)]))


def fit(sample: DataFrame, entries: int = 400, trees: int = 20, depth: int = 4) -> Model:
    """Learn from (text, label) rows: three quarters grow the trees, the rest calibrate their scores.

    With labels of one kind only, or none, there are no trees and every text scores the share of ones.
    """
    sample = stored(sample, "labelled")
    part = F.pmod(F.xxhash64(F.lit("part"), "text"), F.lit(4))
    lexicon = learn_lexicon(sample.where(part != 0), entries)
    rows = stored(with_features(sample.withColumn("part", part), lexicon, "text").drop("text"), "features")
    kinds = rows.groupBy("part").agg(F.min("label").alias("a"), F.max("label").alias("b")).collect()
    if not any(k.part == 0 for k in kinds) or not any(k.part and k.a < k.b for k in kinds):
        return Model(lexicon, None, rows.agg(F.avg("label")).first()[0] or 0.0)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="vector")
    booster = GBTClassifier(featuresCol="vector", labelCol="label", maxIter=trees, maxDepth=depth, seed=7)
    grown = PipelineModel([assembler, booster.fit(assembler.transform(rows.where("part != 0")))])
    scored = grown.transform(rows.where("part = 0")).withColumn("raw_score", vector_to_array("probability")[1])
    isotonic = IsotonicRegression(featuresCol="raw_score", labelCol="label", predictionCol="calibrated")
    return Model(lexicon, grown, isotonic.fit(scored))


def score(docs: DataFrame, model: Model, text: str = "text", name: str = "score") -> DataFrame:
    """Add the column `name`: how likely the text is toxic, from 0 to 1. A null text scores like an empty one.

    A column that already has the name is replaced.
    """
    # The row travels as one column, so that no name of its columns can clash and the text is sent only once.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != name)).alias("row"))
    if model.trees is None:
        return rows.select("row.*", F.lit(float(model.calibration)).alias(name))
    scored = model.trees.transform(with_features(rows, model.lexicon, text, "row"))
    scored = model.calibration.transform(scored.withColumn("raw_score", vector_to_array("probability")[1]))
    return scored.select("row.*", F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)).alias(name))


def fit_documents(docs: DataFrame, labels: DataFrame, limit: int = 20_000) -> Model:
    """A model from at most about `limit` labelled documents outside the held-out fold."""
    return fit(labelled_sample(docs, labels, "doc_id", "text", "toxic", limit))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score(docs, fit_documents(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select(
        "doc_id",
        held_out("doc_id", 5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
