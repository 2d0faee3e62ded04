"""Encodings equal those of the tiktoken library, decode to the same bytes and survive edits."""

import os
import random

import numpy as np
import pytest
import tiktoken

from custodia.llm import bpe

# Made-up texts with odd spacing, marks, scripts and lengths.
TEXTS = [
    None, "", " ", "\n\n  \n", "a", "Hello  world, it's 2024!\n\n\tyou'll see ", "don't 'll 're x're  'tis",
    "é🙂\u0000   x\x1c y", "naïve 北京市  مرحبا", "!!!???***" * 40, "word " * 500, "ab" * 3000, "   lead", "x\r\ny",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.encoder(ranks).ranks, special_tokens={}
    )


def test_encoding_matches_library_and_round_trips(spark, ranks, library):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_random_edits_give_the_encoding_of_the_new_text(ranks, library):
    own, rng = bpe.encoder(ranks), random.Random(5)
    alphabet = ["a", "th", "e", " ", "  ", "\n", "'", "s", "ll", "re", "9", "!", "é", "the", " of"]
    text, ids = "", np.array([], "<u4")
    for _ in range(1500):
        start = rng.randint(0, len(text))
        end = min(len(text), start + rng.choice([0, 0, 1, 3, 9]))
        new = "".join(rng.choices(alphabet, k=rng.choice([0, 1, 2, 5])))
        text, ids = own.revise(text, ids, start, end, new)
        assert ids.tolist() == library.encode_ordinary(text)


def test_appended_bytes_extend_the_table(ranks):
    own = bpe.encoder(ranks)
    whole = b" Antidisestablishmentarianism"
    assert own.last_tokens(whole, own.last_tokens(whole[:9])) == own.last_tokens(whole)
    assert own.walk_back(own.last_tokens(whole)) == own.merged(whole)


def test_revise_rows(spark, ranks, library):
    docs = spark.createDataFrame([("one two", 3, 3, " and"), (None, 0, 0, "x")], "text string, a int, b int, new string")
    rows = bpe.revise(bpe.encode(docs, ranks), ranks, "text", "ids", "a", "b", "new").collect()
    assert (rows[0].text, rows[0].ids) == ("one and two", library.encode_ordinary("one and two"))
    assert rows[1].text is None


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, ranks), ranks).count() == 0
