"""Files read back give what the tokenizers library gives for each whole text."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from custodia.llm import token_files as t
from custodia.llm.bpe import encode_spans

# Made-up texts with odd spacing, marks and a special token's name.
TEXTS = ["Hello  world, it's 2024!\n\n\tyou'll see ", None, "", " ", "é x 北京   y　 z", "a <|endoftext|> b", "word " * 3000, "ab cd"]


def test_round_trip(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = [(i * 7 % 40, TEXTS[i % len(TEXTS)], i) for i in range(40)] + [(None, "no id", 1), (3, "again", 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, start int")
    parts = t.write_tokens(frame, scratch_dir, open(path, encoding="utf-8").read(), 2, 5)
    rows = sorted(t.read_documents(parts, scratch_dir).collect(), key=lambda r: r.start)
    assert len(rows) == len(docs)
    assert [r.doc_id for r in rows] == [None, *sorted(d[0] for d in docs if d[0] is not None)]
    texts = {}
    for i, text, _ in docs:
        texts.setdefault(i, []).append([*library.encode(text or "", add_special_tokens=False).ids, 2])
    start = 0
    for r in rows:
        assert r.start == start
        crcs = [(len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for ids in texts[r.doc_id]]
        assert (r.n_tokens, r.ids_crc32) in crcs
        start += r.n_tokens


def test_empty_table(spark, scratch_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.createDataFrame([], "doc_id long, text string")
    parts = t.write_tokens(docs, scratch_dir, open(path, encoding="utf-8").read(), 2, 3)
    assert t.read_documents(parts, scratch_dir).count() == 0


def test_spans_encoded_together_are_told_apart(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = open(path, encoding="utf-8").read()
    library = Tokenizer.from_str(vocabulary)
    words = ["it's", "x!!", "größe", "<|endoftext|>", "北京", "a ", "ÿ", "12ab", "'s", "don't\n", "re", "　b", "🙂", "tail "]
    spans = [f" {a}{b}".encode() for a in words for b in ("", "é", ".", " ")] + [b"Start", b" ", b"\n\n"]
    encoder = t.SpanEncoder(vocabulary)
    monkeypatch.setattr(t, "_REMEMBERED_BYTES", 3000)
    for _ in range(3):
        for span, ids in zip(spans, encoder(spans)):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(span.decode(), add_special_tokens=False).ids, span
    assert encoder.size <= 3000 + 1000


def test_a_word_is_encoded_once_whatever_follows_it():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary = open(path, encoding="utf-8").read()
    library = Tokenizer.from_str(vocabulary)
    rng = random.Random(6)
    # Made up for the test: words, marks, white space and a special token in any order.
    bits = ["word", "it's", "x", "é", "北", " ", " ", "\n", "\r\n", "\t", ".", "'", "'s", "?!", "%%%", "|", "<|endoftext|>", "7", "　", "🙂"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 12))) for _ in range(3000)]
    ids, offsets = t.encode_texts(pa.array(texts), vocabulary)
    for text, a, b in zip(texts, offsets, offsets[1:]):
        assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids, text
    encoder, asked = t.SpanEncoder(vocabulary), []
    encode_spans(pa.array(["a word, a word. a word!\na word; a word"]), lambda spans: asked.extend(spans) or encoder(spans), encoder.marks)
    assert asked.count(b" word") == 1 and not [s for s in asked if b"word" in s and s != b" word"]


def test_encoding_uses_one_thread():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = t.SpanEncoder(open(path, encoding="utf-8").read())
    library, sizes = encoder.tokenizer, []

    class Watched:
        def encode_batch_fast(self, texts, **options):
            sizes.append(len(texts))
            return library.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    encoder([f" word{i}".encode() for i in range(3 * t._TOGETHER)])
    assert sizes == [1, 1, 1]
