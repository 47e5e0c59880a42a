"""Words and shingles of whole Arrow batches of text, as numpy arrays.

A word is a run of characters other than space and the controls U+0009 to
U+000D.  All of these separators are single bytes in UTF-8, so words are found
and hashed in the column's byte buffer, without a Python object per word.  The
64-bit hashes are the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text that are held in numpy arrays at a time.
BLOCK_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_KEEP = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_29, _31, _32 = np.uint64(29), np.uint64(31), np.uint64(32)
_FIRST, _SECOND = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible avalanche step)."""
    x = (x ^ (x >> _31)) * _FIRST
    x = (x ^ (x >> _29)) * _SECOND
    return x ^ (x >> _32)


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Slices of ``texts`` with about ``limit`` bytes each; a longer text is alone in its slice."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(size, dtype=np.int64)
    at = 0
    while at < len(size):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield texts.slice(at, to - at)
        at = to


def in_blocks(of_block: Callable[[pa.Array], list[np.ndarray]], texts: pa.Array,
              kind: pa.StructType) -> pa.Array:
    """The columns that ``of_block`` makes from each block of ``texts``, as one struct array."""
    parts = [pa.StructArray.from_arrays([pa.array(x, f.type) for x, f in zip(of_block(t), kind)],
                                        fields=list(kind)) for t in blocks(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the ``len(texts) + 1`` offsets of each; a null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def lower_ascii(raw: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return np.where((raw >= 65) & (raw <= 90), raw + np.uint8(32), raw)


def per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many bytes of each text ``mask`` marks."""
    return np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[offsets])


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``raw``, taken eight bytes at a time."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(raw) + 1, "<u8", padded, strides=(1,))
    length = end - start
    value = mix(length.astype(np.uint64) + _STEP)
    todo, at = np.arange(len(length)), 0
    while len(todo):
        left = np.minimum(length[todo] - at, 8)
        value[todo] = mix((value[todo] ^ (eight[start[todo] + at] & _KEEP[left])) + _STEP)
        at += 8
        todo = todo[length[todo] > at]
    return value


class Words:
    """The words of several texts: ``start``, ``end`` in ``raw``, and ``row``, the text of each."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        raw, self.offsets = text_bytes(texts)
        self.raw = lower_ascii(raw) if lower else raw
        inside = np.zeros(len(raw) + 1, bool)
        np.logical_not(_SPACE[raw], out=inside[:-1])
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        first = self.offsets[:-1]
        begins[first] = inside[first]  # a word never continues from one text into the next
        self.start = np.flatnonzero(begins[:-1])
        stops = np.zeros(len(raw) + 1, bool)
        stops[1:] = inside[:-1] & ~inside[1:]
        last = self.offsets[1:]
        last = last[last > 0]
        stops[last] = inside[last - 1]
        self.end = np.flatnonzero(stops)
        self.first = np.searchsorted(self.start, self.offsets)  # of each text, and the total
        self.count = np.diff(self.first)
        self.row = np.repeat(np.arange(len(self.count)), self.count)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.raw, self.start, self.end)


def windows(words: Words, hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(at, hash)``: the first word and the hash of every run of ``n`` words inside one text."""
    if len(hashes) < n:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.flatnonzero(words.row[: len(hashes) - n + 1] == words.row[n - 1 :])
    value = hashes[at]
    for k in range(1, n):
        value = mix(value * _STEP + hashes[at + k])
    return at, value


def shingle_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, hash)``, sorted: each text's distinct ``n``-word shingles.

    A text with fewer than ``n`` words has its whole sequence as its only
    shingle; one without words has none.
    """
    hashes = words.hashes()
    at, value = windows(words, hashes, n)
    row = words.row[at]
    few = np.flatnonzero((words.count > 0) & (words.count < n))
    short = words.count[few].astype(np.uint64)
    for k in range(n - 1):
        has = words.count[few] > k
        short[has] = mix(short[has] * _STEP + hashes[words.first[few[has]] + k])
    row, value = np.concatenate([row, few]), np.concatenate([value, short])
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def word_count(text: Column) -> Column:
    """The number of words in a text; 0 for a null."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([np.empty(0, np.int64), *(Words(t).count for t in blocks(texts))]), pa.int64())

    return count.asNondeterministic()(text)  # keeps the optimizer from computing it twice
