"""Words of whole text columns as 64-bit hashes, computed with array operations on Arrow's bytes.

An alphabet gives every byte a 64-bit code, and 0 to those that separate words. Upper and lower case
of A-Z share a code. Two different words share a hash with a chance of about one in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes worked on at once; a longer text is taken alone.
_SLICE_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit integers, so that every bit depends on all others."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    """The first n powers of an odd number, modulo 2^64; kept for the next call."""
    global _POWERS
    if len(_POWERS) < n:
        factors = np.full(2 * n, _STEP)
        factors[0] = 1
        _POWERS = np.cumprod(factors)
    return _POWERS


_POWERS = np.ones(1, np.uint64)


def alphabet(separators: bytes, same: dict[str, str] | None = None) -> np.ndarray:
    """Codes for words between `separators`; `same` maps characters to the ones that they stand for."""
    codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    for a, b in (same or {}).items():
        codes[ord(a)] = codes[ord(b)]
    return codes


# Words between ASCII white space, and words of letters: A-Z and all characters beyond ASCII.
VISIBLE = alphabet(bytes([0x20, *range(0x09, 0x0E)]))
LETTERS = alphabet(bytes(b for b in range(0x80) if not chr(b).isalpha()))


def text_slices(
    column: pa.Array, size: int = _SLICE_BYTES, rows: int = 1 << 20
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of at most `rows` rows and about `size` bytes.

    Gives each run's first row, its bytes and the offsets of its texts. Null reads as the empty text.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        end = min(end, first + rows)
        yield first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def smaller(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, which bounds the arrays made from each."""
    return (batch.slice(i, rows) for batch in batches for i in range(0, batch.num_rows, rows))


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = VISIBLE, prefixes: tuple[int, ...] = ()
) -> tuple[np.ndarray, ...]:
    """The hash of every word, and for each text the position of its first word (plus the end).

    For each length in `prefixes` a further array has the hashes of the words' first so many bytes;
    a shorter word has the hash of the whole word there.
    """
    white = codes[data] == 0
    begins = ~white
    begins[1:] &= white[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = ~white[firsts]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds, *(np.zeros(0, np.uint64) for _ in prefixes)
    lengths = np.diff(starts, append=len(data))
    within = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = codes[data[starts[0] :]] * _powers(int(lengths.max()))[within]
    total = lambda v: mix(np.add.reduceat(v, starts - starts[0]))
    return total(values), bounds, *(total(np.where(within < n, values, np.uint64(0))) for n in prefixes)


def hash_of(word: str, codes: np.ndarray = LETTERS) -> int:
    """The hash of one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_hashes(data, np.array([0, len(data)]), codes)[0][0])


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of `size` words (fewer at the end of the array: none)."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i, power in enumerate(_powers(size + 1)[1 : size + 1]):
        total += words[i : i + len(total)] * power
    return mix(total)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of `size` words, sorted; one for a shorter text with words."""
    for _, data, offsets in text_slices(column):
        words, bounds = word_hashes(data, offsets)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            yield np.unique(sequence_hashes(words[a:b], min(size, b - a))) if b > a else words[:0]
