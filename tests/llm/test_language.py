"""Held-out accuracy on made-up languages, and odd rows."""

import random

import numpy as np
import pytest

from custodia.llm import language as L

SOUNDS = {"aa": ["ka", "lo", "mi", "nau", "he"], "bb": ["sch", "ung", "er", "ich", "tz"], "cc": ["ção", "nh", "os", "que", "lo"], "dd": ["ый", "ов", "ст", "на", "ть"], "ee": ["eau", "ux", "oi", "le", "que"]}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    make = lambda s: " ".join("".join(rng.choices(s, k=rng.randint(1, 4))) for _ in range(rng.choice([6, 20, 90])))
    names = list(SOUNDS)
    return [(i, make(SOUNDS[names[i % 5]]), names[i % 5]) for i in range(900)]


@pytest.fixture(scope="module")
def model(spark, rows):
    return L.fit_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), limit=100)


def test_held_out_accuracy(spark, rows, model):
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").where("crc32(cast(doc_id as string)) % 5 = 0")
    found = L.identify(docs, model).collect()
    assert len(found) > 100 and np.mean([r.lang_pred == r.doc.lang for r in found]) > 0.97


def test_odd_rows(spark, rows, model):
    texts = [None, "", "123 ...!", "🙂", "ung " * 100_000, "kaloschung"]
    docs = spark.createDataFrame([(None, t, 1.0) for t in texts], "doc_id long, text string, score double")
    found = L.identify(docs, model).collect()
    assert [r.lang_pred for r in found[:5]] == ["und"] * 4 + ["bb"]
    assert all(0 <= r.score <= 1 for r in found)


def test_mixed_text_is_ambiguous(rows, model):
    probabilities = L.decode(np.zeros((1, L.BITS)), model.codes)
    assert np.allclose(probabilities, 1 / 5)


def test_one_language_or_none(spark):
    docs = spark.createDataFrame([(i, "some text", "xx") for i in range(9)], "doc_id long, text string, lang string")
    assert {r.lang_pred for r in L.identify(docs, L.fit_documents(docs)).collect()} == {"xx"}
    assert {r.lang_pred for r in L.identify(docs, L.fit_documents(docs.limit(0))).collect()} == {"und"}
    assert L.identify(docs.limit(0), L.fit_documents(docs)).count() == 0


def test_two_languages(spark, rows):
    docs = spark.createDataFrame([r for r in rows if r[2] in ("aa", "bb")], "doc_id long, text string, lang string")
    found = L.identify(docs, L.fit_documents(docs, limit=100)).collect()
    assert np.mean([r.lang_pred == r.doc.lang for r in found]) > 0.97
