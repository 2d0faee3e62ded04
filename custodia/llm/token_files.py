"""Token ids in flat binary files that training jobs can map into memory.

A folder holds one set of files per part, in ascending order of document ids:

- `part-00000.tokens`: the ids of all its documents, as little-endian unsigned integers of 16 bits, or of 32 if the
  vocabulary needs them;
- `part-00000.offsets`: where each document's ids begin in it, and the end, as unsigned 64-bit integers;
- `part-00000.docs`: the documents' own ids, as signed 64-bit integers (null is the smallest).

The Parquet table `parts` has a row per part with the bytes of an id and its base: the number of ids in all parts
before it.
"""

from __future__ import annotations

import os
import string
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custodia.llm.bpe import encode_spans, starts_piece
from custodia.llm.words import smaller
from custodia.sources.tables import zone

NO_ID = np.iinfo(np.int64).min
# What a worker remembers before it starts afresh: bytes of spans and their ids, with this much for each entry.
_REMEMBERED_BYTES, _ENTRY_BYTES = 64 << 20, 250
# Longer spans of text rarely repeat and are not remembered.
_LONGEST = 200
# Spans that are encoded as one text. One that begins with a mark follows this word there.
_TOGETHER = 500
_WORD = b" a"


class SpanEncoder:
    """Ids of spans of text, with a vocabulary of the tokenizers library."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        # Each character of a byte-level token stands for a byte; added tokens are plain text.
        added = {i: len(t.content.encode()) for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        sizes = {i: len(token) for token, i in self.tokenizer.get_vocab().items()} | added
        self.bytes_of = np.zeros(max(sizes, default=0) + 1, np.int64)
        self.bytes_of[list(sizes)] = list(sizes.values())
        # Texts may be cut at marks that no added token holds.
        inside = {c for t in self.tokenizer.get_added_tokens_decoder().values() for c in t.content}
        self.marks = "".join(c for c in string.punctuation if c not in inside).encode()
        self.known: dict[bytes, bytes] = {}
        self.size = 0

    def encode_new(self, spans: list[bytes]) -> dict[bytes, bytes]:
        """Ids of each span. Those that may follow each other unchanged are encoded together and then told apart."""
        free, alone = [], []
        for s in spans:
            if starts_piece(s):
                free.append(s)
            elif s[:1] in self.marks and starts_piece(_WORD + s):
                free += (_WORD, s)
            else:
                alone.append([s])
        groups = [free[i : i + _TOGETHER] for i in range(0, len(free), _TOGETHER)] + alone
        out = {}
        for group in groups:
            # A batch of one stays in this thread; Spark keeps the other cores busy.
            (found,) = self.tokenizer.encode_batch_fast([b"".join(group).decode()], add_special_tokens=False)
            ids = np.array(found.ids, "<u4")
            ends = np.cumsum(np.fromiter(map(len, group), np.int64, len(group)))
            cuts = (4 * np.searchsorted(np.cumsum(self.bytes_of[ids]), ends - 1, side="right") + 4).tolist()
            flat = ids.tobytes()
            out.update(zip(group, [flat[a:b] for a, b in zip([0, *cuts], cuts)]))
        return out

    def __call__(self, spans: list[bytes]) -> list[bytes]:
        new = self.encode_new([s for s in spans if s not in self.known])
        self.known.update(new)
        found = [self.known[s] for s in spans]
        for s in [s for s in new if len(s) > _LONGEST]:
            del self.known[s], new[s]
        size = sum(map(len, new)) + sum(map(len, new.values())) + _ENTRY_BYTES * len(new)
        self.size += size
        if self.size > _REMEMBERED_BYTES:
            self.known, self.size = (new, size) if size <= _REMEMBERED_BYTES else ({}, 0)
        return found


@lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> SpanEncoder:
    return SpanEncoder(vocabulary)


def encode_texts(column: pa.Array, vocabulary: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of a string column with a byte-level vocabulary of the tokenizers library, and where each text begins."""
    own = _encoder(vocabulary)
    return encode_spans(column, own, own.marks)


def write_tokens(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int, parts: int, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode `text`, end every document with `end_id` and write the files described above to `folder`.

    A null or empty text is a document of the end id alone. Returns the table of parts. A task that runs
    again writes the same files again; they take their names only when complete.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    width = 2 if max(Tokenizer.from_str(vocabulary).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pafs.FileSystem.from_uri(folder)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        name = f"{root}/part-{part:05d}"
        files.create_dir(root)
        ids, sizes = [], []
        with files.open_output_stream(f"{name}.tokens.{attempt}") as out:
            for batch in smaller(batches):
                found, offsets = encode_texts(batch.column("text"), shared.value)
                out.write(np.insert(found, offsets[1:], end_id).astype(f"<u{width}").tobytes())
                ids.append(batch.column("doc_id").fill_null(NO_ID).to_numpy())
                sizes.append(np.diff(offsets) + 1)
        sizes = np.concatenate([[0], *sizes]).astype("<u8")
        for kind, values in (("offsets", np.cumsum(sizes)), ("docs", np.concatenate([np.zeros(0, "<i8"), *ids]))):
            with files.open_output_stream(f"{name}.{kind}.{attempt}") as out:
                out.write(values.tobytes())
        for kind in ("tokens", "offsets", "docs"):
            files.move(f"{name}.{kind}.{attempt}", f"{name}.{kind}")
        yield pa.RecordBatch.from_pydict({"part": [part], "documents": [len(sizes) - 1], "tokens": [int(sizes.sum())]})

    counted = rows.mapInArrow(run, "part long, documents long, tokens long")
    counted.write.parquet(f"{folder}/counts")
    # One row per part: small enough for a single running sum.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = docs.sparkSession.read.parquet(f"{folder}/counts").withColumn("width", F.lit(width))
    counted.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))).write.parquet(f"{folder}/parts")
    return docs.sparkSession.read.parquet(f"{folder}/parts")


def map_file(folder: str, name: str, kind: str) -> np.ndarray:
    """One file as an array: mapped into memory where the file system allows it, else read."""
    files, root = pafs.FileSystem.from_uri(folder)
    path = f"{root}/{name}"
    if not files.get_file_info(path).size:
        return np.zeros(0, kind)
    if isinstance(files, pafs.LocalFileSystem):
        return np.memmap(path, kind, mode="r")
    with files.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_documents(parts: DataFrame, folder: str) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it in all parts), n_tokens and ids_crc32.

    The latter is the crc32 of its ids as little-endian unsigned 32-bit integers, whatever their width in the file.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                name, width = f"part-{row['part']:05d}", row["width"]
                kinds = (("tokens", f"<u{width}"), ("offsets", "<u8"), ("docs", "<i8"))
                tokens, offsets, docs = (map_file(folder, f"{name}.{kind}", values) for kind, values in kinds)
                offsets = offsets.astype(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(np.array(docs), mask=np.array(docs) == NO_ID),
                    "start": offsets[:-1] + row["base"],
                    "n_tokens": np.diff(offsets),
                    "ids_crc32": pa.array([zlib.crc32(tokens[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64()),
                })

    dealt = parts.repartition(max(1, parts.count()), "part")
    return dealt.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenised_documents(spark: SparkSession, folder: str, vocabulary: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token files of all documents to a new folder of the work area and read them back."""
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        text = file.read()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = zone(spark, f"tokens/{uuid.uuid4().hex}")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return read_documents(write_tokens(docs, out, text, end_id, parts), out)
