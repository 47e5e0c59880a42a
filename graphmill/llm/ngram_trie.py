"""A compact n-gram trie of numpy arrays that tasks read through a memory map.

Each level holds the n-grams of one length, sorted by context and word: the
word, and its quantised log probability and back-off weight in one byte each.
Where a context's words begin is an ascending sequence of pointers, stored in
Elias-Fano form in little more than two bits each: the low bits as they are,
the high bits as gaps in unary code.
"""

from __future__ import annotations

import json

import numpy as np

_U = np.uint64


class EliasFano:
    """An ascending sequence of integers; ``get`` looks up many at once."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray, shift: int):
        self.low, self.high, self.ones, self.shift = low, high, ones, shift

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        n, top = len(values), int(values[-1]) + 1
        shift = max((top // n).bit_length() - 1, 0)
        at = (values >> shift) + np.arange(n)
        bits = np.zeros((int(at[-1]) // 64 + 1) * 64, np.uint8)
        bits[at] = 1
        high = np.packbits(bits, bitorder="little").view("<u8")
        kind = next(t for t in ("u1", "u2", "u4", "u8") if shift <= 8 * np.dtype(t).itemsize)
        ones = np.cumsum(np.bitwise_count(high), dtype=np.uint32)  # up to and with each word
        return cls((values & ((1 << shift) - 1)).astype(kind), high, ones, shift)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``: find the word of the high bits that holds the one in question, then its place there."""
        at = np.searchsorted(self.ones, index, "right")
        word = self.high[at]
        left = index - np.where(at > 0, self.ones[np.maximum(at, 1) - 1], 0).astype(np.int64)
        place = np.zeros(len(index), np.int64)
        for half in (32, 16, 8, 4, 2, 1):
            count = np.bitwise_count(word & _U((1 << half) - 1)).astype(np.int64)
            beyond = left >= count
            left -= np.where(beyond, count, 0)
            word = np.where(beyond, word >> _U(half), word)
            place += half * beyond
        return ((at * 64 + place - index) << self.shift) | self.low[index].astype(np.int64)


def quantise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(codes, centres)``: each value by the nearest of up to 256 centres, spread by how common values are."""
    centres = np.unique(np.quantile(values, np.linspace(0, 1, 256))) if len(values) else np.zeros(1)
    return np.searchsorted((centres[1:] + centres[:-1]) / 2, values).astype(np.uint8), centres


class Level:
    """The n-grams of one length."""

    def __init__(self, pointers: EliasFano, word: np.ndarray, codes: np.ndarray, centres: np.ndarray,
                 back_codes: np.ndarray, back_centres: np.ndarray):
        self.pointers, self.word = pointers, word
        self.codes, self.centres, self.back_codes, self.back_centres = codes, centres, back_codes, back_centres

    @classmethod
    def build(cls, context: np.ndarray, word: np.ndarray, contexts: int, log_p: np.ndarray, back: np.ndarray) -> Level:
        """``context`` and ``word`` sorted; ``log_p`` of each n-gram; ``back``, the weight of each *context*."""
        pointers = EliasFano.build(np.searchsorted(context, np.arange(contexts + 1)).astype(np.int64))
        return cls(pointers, word.astype(np.uint32), *quantise(log_p), *quantise(back))

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The node of each ``word`` after its ``context``, or -1: successor search among the context's words."""
        node = np.full(len(context), -1)
        asked = np.flatnonzero((context >= 0) & (word >= 0))
        if not len(asked) or not len(self.word):
            return node
        low, end = self.pointers.get(context[asked]), self.pointers.get(context[asked] + 1)
        word, high = word[asked], end.copy()
        while (low < high).any():
            middle = (low + high) // 2
            before = (self.word[np.minimum(middle, len(self.word) - 1)] < word) & (low < high)
            low, high = np.where(before, middle + 1, low), np.where(before | (low >= high), high, middle)
        found = (low < end) & (self.word[np.minimum(low, len(self.word) - 1)] == word)
        node[asked[found]] = low[found]
        return node

    def log_p(self, node: np.ndarray) -> np.ndarray:
        return self.centres[self.codes[node]]

    def back(self, context: np.ndarray) -> np.ndarray:
        return self.back_centres[self.back_codes[context]]


_FIELDS = ("word", "codes", "centres", "back_codes", "back_centres")


def to_bytes(levels: list[Level]) -> bytes:
    """All levels as one file: a line that says where each array lies, then the arrays at multiples of eight."""
    arrays, shifts = [], []
    for level in levels:
        arrays += [level.pointers.low, level.pointers.high, level.pointers.ones, *(getattr(level, f) for f in _FIELDS)]
        shifts.append(level.pointers.shift)
    at, places = 0, []
    for a in arrays:
        places.append((at, len(a), a.dtype.str))
        at += -(-a.nbytes // 8) * 8
    head = json.dumps({"shifts": shifts, "places": places}).encode()
    head += b" " * (-(len(head) + 1) % 8) + b"\n"
    return head + b"".join(a.tobytes() + b"\0" * (-a.nbytes % 8) for a in arrays)


def open_file(path: str) -> list[Level]:
    """Read levels back; arrays stay on disk until they are touched, and processes on a machine share them."""
    with open(path, "rb") as f:
        head = f.readline()
    raw = np.memmap(path, np.uint8, "r", offset=0)
    shape = json.loads(head)
    arrays = [np.asarray(raw[len(head) + at : len(head) + at + n * np.dtype(kind).itemsize]).view(kind)
              for at, n, kind in shape["places"]]
    step = 3 + len(_FIELDS)
    return [Level(EliasFano(*arrays[k * step : k * step + 3], shift), *arrays[k * step + 3 : (k + 1) * step])
            for k, shift in enumerate(shape["shifts"])]
