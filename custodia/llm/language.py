"""Language identification by error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit looks at the byte n-grams of a text;
the language whose codeword loses least against all classifiers' margins wins, so a few wrong bits do no
harm. A small lead over the second best marks the text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.llm.training import held_out
from custodia.llm.words import mix, text_slices

# Lengths of the n-grams in bytes, and the number of places that they are hashed to.
GRAMS, PLACES = (1, 2, 3), 4096
# Texts whose counts are held at once, which bounds the memory for short ones.
ROWS_AT_ONCE = 256
BITS = 15
# Below this lead in probability the second best language is too near.
CLEAR_LEAD = 0.2
UNKNOWN = "und"

# Letters keep their byte, in lower case; everything else separates words.
_LETTER = np.array([b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256)], np.uint64)


class Model(NamedTuple):
    """Languages, their codewords (+1 and -1) and the weights of each bit's classifier."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def gram_shares(column: pa.Array) -> np.ndarray:
    """A row of PLACES values per text: how often each n-gram occurs, damped and scaled to length one."""
    out = [np.zeros((0, PLACES), np.float32)]
    for _, data, offsets in text_slices(column, rows=ROWS_AT_ONCE):
        texts = len(offsets) - 1
        row = np.repeat(np.arange(texts) * PLACES, np.diff(offsets))
        letters, counts = _LETTER[data], np.zeros(texts * PLACES)
        for n in GRAMS:
            if len(data) >= n:
                gram = sum(letters[i : len(data) - n + 1 + i] << np.uint64(8 * i) for i in range(n))
                whole = (row[: len(gram)] == row[n - 1 :]) & (gram != sum(0x20 << 8 * i for i in range(n)))
                place = row[: len(gram)][whole] + (mix(gram[whole] + np.uint64(n << 32)) % np.uint64(PLACES)).astype(np.int64)
                counts += np.bincount(place, minlength=texts * PLACES)
        counts = np.sqrt(counts.reshape(texts, PLACES))
        out.append((counts / np.maximum(np.linalg.norm(counts, axis=1, keepdims=True), 1e-9)).astype(np.float32))
    return np.concatenate(out)


def codewords(languages: int, bits: int = BITS, draws: int = 2000) -> np.ndarray:
    """The draw of random codewords whose two nearest are farthest apart, with no bit equal for all.

    Two languages get a word and its complement, which hardly any draw would give.
    """
    rng, best, apart = np.random.default_rng(17), np.ones((languages, bits)), -1
    if languages == 2:
        return np.outer([1.0, -1.0], rng.choice([-1.0, 1.0], bits))
    for _ in range(draws if languages > 1 else 0):
        codes = rng.choice([-1.0, 1.0], (languages, bits))
        distance = (bits - codes @ codes.T) / 2 + bits * np.eye(languages)
        if distance.min() > apart and (abs(codes.sum(axis=0)) < languages).all():
            best, apart = codes, distance.min()
    return best


def fit(grams: np.ndarray, language: np.ndarray, steps: int = 200) -> Model:
    """One logistic classifier per bit, learned together by gradient descent."""
    languages, which = np.unique(language, return_inverse=True)
    codes = codewords(len(languages))
    x, y = np.column_stack([grams, np.ones(len(grams), np.float32)]), codes[which].astype(np.float32)
    # Every language weighs the same, however many texts it has.
    weight = (1 / np.bincount(which))[which, None].astype(np.float32) / max(len(languages), 1)
    weights, speed = np.zeros((x.shape[1], BITS), np.float32), np.zeros((x.shape[1], BITS), np.float32)
    for _ in range(steps):
        pull = x.T @ (weight * y / (1 + np.exp(np.clip(y * (x @ weights), -30, 30))))
        speed = 0.9 * speed + pull - 1e-5 * weights
        weights += 5 * speed
    return Model([str(name) for name in languages], codes, weights)


def decode(margins: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Probability of each language: how little its codeword loses against the margins of all bits."""
    loss = np.logaddexp(0, -margins[:, None, :] * codes[None, :, :]).sum(axis=2)
    share = np.exp(loss.min(axis=1, keepdims=True) - loss)
    return share / share.sum(axis=1, keepdims=True)


def fit_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang", limit: int = 1000) -> Model:
    """A model from about `limit` documents of each language, outside the held-out fold."""
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("string").alias("text"), F.col(lang).alias("lang"))
    rows = rows.where(~held_out("id", 5) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # Few values, each with its share of documents to take.
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for name, count in sorted(counts.items()):
        share = F.when(F.col("lang") == name, min(1.0, limit / count)).otherwise(share)
    sample = rows.where(F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(1 << 30)) < share * (1 << 30))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [g.tobytes() for g in gram_shares(batch.column("text"))]
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "grams": pa.array(grams, pa.binary())})

    found = sample.select("lang", "text").mapInArrow(run, "lang string, grams binary").toArrow()
    grams = np.frombuffer(b"".join(found["grams"].to_pylist()), np.float32).reshape(-1, PLACES)
    return fit(grams, np.array(found["lang"].to_pylist(), object).astype(str))


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """`docs` as a column `doc`, with lang_pred, score (its probability) and ambiguous.

    A text that is null or has no letter is `und` with score 0 and not ambiguous, and so is every text if the
    model knows no language.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.when(F.col(text).rlike(r"\p{L}"), F.col(text)).alias("text"))
    schema = T.StructType([
        T.StructField("doc", rows.schema["doc"].dataType), T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("ambiguous", T.BooleanType()),
    ])
    names = np.array([*model.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = ~batch.column("text").is_null().to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score, lead = np.full(len(known), -1), np.zeros(len(known)), np.ones(len(known))
            if known.any():
                grams = gram_shares(batch.column("text").filter(pa.array(known)))
                share = decode(grams @ model.weights[:-1] + model.weights[-1], model.codes)
                ordered = np.sort(np.column_stack([np.zeros(len(share)), share]), axis=1)
                best[known], score[known], lead[known] = share.argmax(axis=1), ordered[:, -1], ordered[:, -1] - ordered[:, -2]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(names[best].tolist(), pa.string()), pa.array(score), pa.array(lead < CLEAR_LEAD)],
                names=schema.names,
            )

    return rows.mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = identify(docs.select("doc_id", "text"), fit_documents(docs))
    return found.select("doc.doc_id", held_out("doc.doc_id", 5).alias("held_out"), "lang_pred", "score", "ambiguous")
