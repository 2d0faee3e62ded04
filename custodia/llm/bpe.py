"""Byte-level BPE encoding and decoding by dynamic programming over byte prefixes.

In a byte-pair encoding every prefix of a piece of text has exactly one last token: the token that
ends the prefix and forms a valid pair with the last token of what stands before it. Storing that
token for every prefix gives the encoding by walking back from the end. Appended bytes only extend
the table, and after an edit only the entries from the edited position on are computed again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodia.llm.words import smaller, text_slices

# How the public byte-level vocabularies split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# First bytes of characters that are surely no white space (ASCII, and most others by first byte).
_VISIBLE = np.zeros(256, bool)
_VISIBLE[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xEE)]] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_SEEN = rb"\x21-\x7E\xC3-\xDF\xE4-\xED"
_STARTS_PIECE = re.compile(rb"[ \n](?=[%b])(?s:.*)(?:[\x21-\x7E]|[\xC3-\xDF\xE4-\xED][\x80-\xFF])" % _SEEN).fullmatch
# Bytes of text whose distinct spans are encoded together.
_SLICE_BYTES = 8 << 20
# Runs copied at once, which bounds the memory for their positions.
_RUNS_AT_ONCE = 1 << 16
# Entries a worker remembers before it starts afresh, and the longest prefix that it remembers.
_REMEMBERED, _REMEMBERED_BYTES = 1 << 19, 64
# A match of the split pattern depends on at most this many characters after its end.
_LOOKAHEAD = 3


def take_runs(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray, which: np.ndarray):
    """The runs of `values` that `which` names, one after another, and where each begins (plus the end)."""
    ends = np.concatenate([[0], np.cumsum(sizes[which])])
    out = np.empty(ends[-1], values.dtype)
    for first in range(0, len(which), _RUNS_AT_ONCE):
        own = which[first : first + _RUNS_AT_ONCE]
        begin, end = ends[first], ends[first + len(own)]
        shift = np.repeat(starts[own] - ends[first : first + len(own)], sizes[own])
        out[begin:end] = values[shift + np.arange(begin, end)]
    return out, ends


def starts_piece(span: bytes) -> bool:
    """Whether a span begins with a blank or line break before a visible character and ends with one that is visible.

    After such a span, another one is split into the same pieces as alone.
    """
    return _STARTS_PIECE(span) is not None


def encode_spans(
    column: pa.Array, encode: Callable[[list[bytes]], list[bytes]], marks: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a string column with a byte-level vocabulary: all ids, and where each text's ids begin.

    A blank or line break between two visible characters always starts a new piece, and so does a punctuation
    mark after a letter. Texts are cut there, the latter at the ASCII `marks` given, and each distinct span is
    encoded once; `encode` gives ids as little-endian unsigned 32-bit integers.
    """
    is_mark = np.zeros(256, bool)
    is_mark[list(marks)] = True
    ids, counts = [np.zeros(0, "<u4")], [np.zeros(1, np.int64)]
    for _, data, offsets in text_slices(column, _SLICE_BYTES):
        blank = np.flatnonzero((data[1:-1] == 0x20) | (data[1:-1] == 0x0A)) + 1
        before, first = data[blank - 1], data[blank - 2]
        seen = (before < 0x80) & _VISIBLE[before] | (before >= 0x80) & (first >= 0xC3) & _VISIBLE[first]
        starts = np.zeros(len(data) + 1, bool)
        starts[blank[seen & _VISIBLE[data[blank + 1]]]] = True
        if marks:
            starts[1:-1] |= is_mark[data[1:]] & _LETTER[data[:-1]]
        starts[offsets] = True
        cuts = np.flatnonzero(starts)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(data)]
        spans = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
        encoded = encode(spans.dictionary.to_pylist())
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        which = spans.indices.to_numpy()
        found, starts = take_runs(np.frombuffer(b"".join(encoded), "<u4"), np.cumsum(sizes) - sizes, sizes, which)
        ids.append(found)
        counts.append(np.diff(starts[np.searchsorted(cuts, offsets)]))
    return np.concatenate(ids), np.cumsum(np.concatenate(counts))


class PrefixEncoder:
    """Encodes with one vocabulary, given as token bytes to rank (the rank is the token id)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pattern = regex.compile(pattern)
        self._pairs: dict[tuple[int, int], bool] = {}
        self._last: dict[bytes, int] = {}
        self._spans: dict[bytes, bytes] = {}

    def merged(self, piece: bytes) -> list[int]:
        """The definition: join the neighbouring pair of lowest rank until none can be joined."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.ranks) + 1) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best > len(self.ranks):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def fits(self, left: int, right: int) -> bool:
        """Whether `right` can follow `left`: encoding their bytes together gives them back."""
        pair = (left, right)
        known = self._pairs.get(pair)
        if known is None:
            if len(self._pairs) >= _REMEMBERED:
                self._pairs.clear()
            known = self._pairs[pair] = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
        return known

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of `piece`; `known` holds those of its first prefixes."""
        last = list(known or ())
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = self.ranks.get(piece[start:end])
                if token is not None and (start == 0 or self.fits(last[start - 1], token)):
                    last.append(token)
                    break
        return last

    def walk_back(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens stands for."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return ids[::-1]

    def last_token(self, prefix: bytes) -> int:
        """The last token of one short prefix; what many pieces begin with is worked out once."""
        token = self._last.get(prefix)
        if token is None:
            for start in range(len(prefix)):
                token = self.ranks.get(prefix[start:])
                if token is not None and (start == 0 or self.fits(self.last_token(prefix[:start]), token)):
                    break
            if len(self._last) >= _REMEMBERED:
                self._last.clear()
            self._last[prefix] = token
        return token

    def piece_ids(self, piece: bytes) -> list[int]:
        """The encoding of one match of the split pattern."""
        if len(piece) > _REMEMBERED_BYTES:
            return self.walk_back(self.last_tokens(piece))
        ids = []
        while piece:
            ids.append(self.last_token(piece))
            piece = piece[: -len(self.tokens[ids[-1]])]
        return ids[::-1]

    def span_ids(self, span: bytes) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers, remembered."""
        ids = self._spans.get(span)
        if ids is None:
            if len(self._spans) >= _REMEMBERED:
                self._spans.clear()
            pieces = self.pattern.findall(span.decode())
            ids = self._spans[span] = np.array([i for p in pieces for i in self.piece_ids(p.encode())], "<u4").tobytes()
        return ids

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a string column and the position where each text's ids begin."""
        return encode_spans(column, lambda spans: [self.span_ids(span) for span in spans])

    def revise(self, text: str, ids: np.ndarray, start: int, end: int, new: str) -> tuple[str, np.ndarray]:
        """Replace `text[start:end]` by `new` and return the new text with its ids.

        Only pieces near the edit are encoded again: those before it keep their ids, and as soon as
        a piece boundary behind it falls on an old one, so does the rest. Appending is an edit at
        the end.
        """
        changed = text[:start] + new + text[end:]
        at, starts = 0, []  # where encoding begins; where the old pieces begin
        for match in self.pattern.finditer(text):
            starts.append(match.start())
            if match.end() + _LOOKAHEAD <= start:
                at = match.end()
        shift = len(new) - (end - start)
        old_cuts = set(starts[1:]) | {len(text)}
        middle_start, fresh = at, []
        while at < len(changed):
            if at >= start + len(new) and at - shift in old_cuts:
                break
            match = self.pattern.match(changed, at)
            fresh += self.piece_ids(match.group().encode())
            at = match.end()
        sizes = np.cumsum([0, *(len(self.tokens[i]) for i in ids.tolist())])
        kept = int(np.searchsorted(sizes, len(text[:middle_start].encode())))
        rest = int(np.searchsorted(sizes, len(text[: at - shift].encode())))
        return changed, np.concatenate([ids[:kept], np.array(fresh, "<u4"), ids[rest:]])


def read_ranks(path: str) -> bytes:
    """A vocabulary file: a line with the base64 of the token's bytes and its rank per token."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoder(ranks: bytes, pattern: str = SPLIT_PATTERN) -> PrefixEncoder:
    """One encoder per vocabulary and process, so that what it remembers serves all tasks."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return PrefixEncoder({base64.b64decode(token): int(rank) for token, rank in pairs}, pattern)


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All tokens' bytes in the order of their ids, and where each begins."""
    tokens = encoder(ranks).tokens
    lengths = np.zeros(max(tokens) + 2, np.int64)
    for rank, token in tokens.items():
        lengths[rank + 1] = len(token)
    return np.frombuffer(b"".join(tokens[r] for r in sorted(tokens)), np.uint8), np.cumsum(lengths)


def encode(docs: DataFrame, ranks: bytes, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the column `ids` (array of int) with the encoding of `text`.

    A null or empty text gives an empty array. Other columns stay as they are, except that a column
    already named as `ids` is replaced.
    """
    docs = docs.drop(ids)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in smaller(batches):
            found, offsets = own.encode(batch.column(text))
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(found.view(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, ids])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, ranks: bytes, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the binary column `decoded` with the bytes that `ids` stand for; null gives no bytes.

    A text cut between tokens may end inside a character, so the result is not a string column.
    """
    docs = docs.drop(decoded)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, starts = _token_bytes(shared.value)
        for batch in smaller(batches):
            column = batch.column(ids)
            values = column.flatten().to_numpy(zero_copy_only=False)
            data, ends = take_runs(table, starts[:-1], np.diff(starts), values)
            counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            cuts = ends[np.concatenate([[0], np.cumsum(counts)])]
            out = pa.Array.from_buffers(
                pa.large_binary(), len(column), [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
            )
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, out.cast(pa.binary())], names=[*batch.schema.names, decoded]
            )

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(decoded, T.BinaryType())]))


def revise(docs: DataFrame, ranks: bytes, text: str, ids: str, start: str, end: str, new: str) -> DataFrame:
    """Replace the characters from `start` to `end` of each text by `new` and bring its ids up to date.

    Returns the same columns with `text` and `ids` revised, encoding only what stands near the edit.
    A row with a null in one of these columns stays as it is.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for batch in batches:
            texts, found = [], []
            for row in batch.select([text, ids, start, end, new]).to_pylist():
                t, i, a, b, n = (row[c] for c in (text, ids, start, end, new))
                if None not in (t, i, a, b, n):
                    t, i = own.revise(t, np.array(i, "<u4"), a, b, n)
                texts.append(t)
                found.append(None if i is None else list(i))
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {text: pa.array(texts, pa.string()), ids: pa.array(found, pa.list_(pa.int32()))}
            yield pa.RecordBatch.from_pydict(columns)

    return docs.mapInArrow(run, docs.schema)


def ids_text(ids: str) -> Column:
    """Decimal ids joined by one space."""
    return F.concat_ws(" ", F.col(ids).cast("array<string>"))


def encode_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again and return the digests of both.

    `vocabulary` is the path of a rank file; by default the 50k byte-level one in TOKENIZER_DIR.
    """
    ranks = read_ranks(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return decode(encode(docs, ranks).drop("text"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_text("ids"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
