"""Stretches of a text that repeat the same words over and over, and the text without the repeats.

A run is a maximal stretch of at least six words that goes through its smallest
period four times or more.  Each of its words then occurs four times in it.  A
word that occurs less often in a text is in no run, so the text is split there;
in the shorter segments other words are too rare and split them again, until
nothing changes.  Ordinary prose falls apart within a few turns.

What survives is scanned at the lags that can be periods.  Between a lag and
twice that lag, every run holds a grid point from which a block of words recurs
one period on, and no sooner: comparing the hashes of blocks finds the lag, and
comparing the words of the segment at this lag finds the ends of the run.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from graphmill.llm.words import Words, blocks, mix

#: A run has at least so many words and so many periods.
MIN_WORDS, MIN_PERIODS = 6, 4

FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, text: string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _borders(*keys: np.ndarray) -> np.ndarray:
    """Where a stretch of neighbours with equal keys begins, and the total length."""
    new = np.ones(len(keys[0]) + 1, bool)
    new[1:-1] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new) if len(keys[0]) else np.zeros(1, np.int64)


def surviving_words(word: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(at, borders)``: the words that can be in a run, and where each segment of them begins in ``at``.

    ``word`` numbers the distinct words, ``text`` the texts that they are in.
    """
    at, segment = np.arange(len(word)), text
    kinds = word.max(initial=0) + 1
    while True:
        _, kind, times = np.unique(segment * kinds + word[at], return_inverse=True, return_counts=True)
        often = times[kind] >= MIN_PERIODS
        left, segment = at[often], segment[often]
        borders = _borders(left - np.arange(len(left)), segment)
        size = np.diff(borders)
        long = np.repeat(size >= MIN_WORDS, size)
        if long.all() and len(left) == len(at):
            return at, borders
        at, segment = left[long], np.repeat(np.arange(len(size)), size)[long]


def _lags(word: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Distinct ``(segment, lag)`` pairs that hold every run of the segments."""
    segment = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    longest, found = np.diff(borders).max(initial=0), [np.empty((0, 2), np.int64)]
    block, lag = mix(word.astype(np.uint64) + _STEP), 1  # hashes of blocks of ``lag`` words
    while lag * MIN_PERIODS <= longest:
        block = mix(block[:-lag] * _STEP + block[lag:])
        grid = np.zeros(-(-len(block) // lag) * lag, np.uint64)
        grid[: len(block)] = block
        grid = grid.reshape(-1, lag)
        again = grid[1:] == grid[:-1, :1]
        row = np.flatnonzero(again.any(axis=1))
        period = lag + again[row].argmax(axis=1)
        found.append(np.stack([segment[row * lag], period], axis=1))
        lag *= 2
    return np.unique(np.concatenate(found), axis=0)


def runs(word: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, in order of start and period; ``start`` counts all words."""
    at, borders = surviving_words(word, text)
    left, found = word[at], [np.empty((0, 3), np.int64)]
    for segment, period in _lags(left, borders).tolist():
        words = left[borders[segment] : borders[segment + 1]]
        ends = _borders(words[:-period] == words[period:])
        start, length = ends[:-1], np.diff(ends) + period
        run = (length >= max(MIN_WORDS, MIN_PERIODS * period)) & (words[start] == words[start + period])
        start = at[borders[segment]] + start[run]
        found.append(np.stack([start, length[run], np.full(len(start), period)], axis=1))
    found = np.concatenate(found)
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    # a run also repeats at multiples of its period
    found = found[_borders(found[:, 0], found[:, 1])[:-1]]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    found = runs(np.unique(words.hashes(), return_inverse=True)[1], words.row)
    change = np.zeros(len(words.row) + 1, np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    row = words.row[found[:, 0]]
    raw, short = words.raw.tobytes(), []
    for k, (a, b) in enumerate(zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())):
        parts = raw[a:b].split()  # splits at the same characters
        short.append(b" ".join(compress(parts, kept[words.first[k] : words.first[k + 1]].tolist())).decode())
    found[:, 0] -= words.first[row]
    lists = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in found.T], fields=list(_RUN)))
    return pa.StructArray.from_arrays([lists, pa.array(short, pa.string())], ["runs", "text"])


def collapse_runs(text: Column | str) -> Column:
    """``runs`` of a text, and the ``text`` in which each run is left with its first period.

    Words are numbered from 0; ``start`` and ``length`` count them.  Runs may
    overlap, and a word goes if it lies behind the first period of any run.
    Words that stay are joined by single spaces.  A null or empty text has no
    runs and stays empty.
    """

    @F.arrow_udf(FOUND)
    def collapse(texts: pa.Array) -> pa.Array:
        parts = [_collapse(t) for t in blocks(texts)]
        return pa.concat_arrays(parts) if parts else _collapse(pa.array([], pa.string()))

    return collapse.asNondeterministic()(text)  # keeps the optimizer from computing it twice


def steadiest_run(runs: Column) -> Column:
    """The run that goes through its period most often; the first one of equals, null without runs."""

    def order(a: Column, b: Column) -> Column:
        more, less = a["length"] * b["period"], b["length"] * a["period"]
        return (F.when(more != less, F.when(more > less, -1).otherwise(1))
                .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                .otherwise(F.when(a["period"] < b["period"], -1).otherwise(1)))

    return F.get(F.array_sort(runs, order), F.lit(0))
