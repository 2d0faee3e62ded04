"""Held-out accuracy on made-up texts, and odd rows. The insults are made up for the test."""

import random

import pytest

from custodia.llm import toxicity

INSULTS = ["grumblefot", "snorkwit", "blatherpig", "zwobbelnase"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(3000)]
    rows = []
    for i in range(1200):
        own = rng.choices(words, k=rng.choice([8, 30, 120]))
        toxic = i % 6 == 0
        for _ in range(3 * toxic):
            own.insert(rng.randrange(len(own)), rng.choice(INSULTS) + rng.choice(["", "e", "isch"]))
        rows.append((i, " ".join(own), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    return toxicity.fit_documents(docs.drop("toxic"), docs.select("doc_id", "toxic"), 5000)


def test_held_out_accuracy(spark, texts, model):
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int").where("crc32(cast(doc_id as string)) % 5 = 0")
    rows = toxicity.score(docs, model).collect()
    right = sum((r.score >= 0.5) == bool(r.toxic) for r in rows)
    assert len(rows) > 150 and right / len(rows) > 0.97


def test_odd_rows(spark, model):
    rows = [(None, None, 1.0), (1, "", 2.0), (2, " \n", 3.0), (3, "grumblefot " * 100_000, 4.0), (3, "grumblefot snorkwit you", 5.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = toxicity.score(docs, model).collect()
    assert len(found) == 5 and all(0 <= r.score <= 1 for r in found)
    assert [r.score >= 0.5 for r in found] == [False, False, False, True, True]


def test_disguised_entry_is_counted():
    import numpy as np
    import pyarrow as pa

    from custodia.llm.words import hash_of

    lexicon = (np.array([hash_of("grumblefot")], np.uint64), np.array([4.0]))
    rows = toxicity.text_features(pa.array(["you grumblefot", "you Grumbl3f0t", "plain", None]), lexicon)
    names = toxicity.FEATURES
    assert (rows[:, names.index("hits")] > 0).tolist() == [True, False, False, False]
    assert (rows[:, names.index("disguised_hits")] > 0).tolist() == [False, True, False, False]
    assert (rows[:, names.index("addressed")] > 0).tolist() == [True, False, False, False]


def test_one_kind_of_label_or_none(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        rows = toxicity.score(docs, toxicity.fit_documents(docs, known)).collect()
        assert [r.score for r in rows] == [0.0, 0.0]
    assert toxicity.score(docs.limit(0), toxicity.fit_documents(docs, labels)).count() == 0
