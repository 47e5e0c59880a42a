"""Equal strings of a fixed length in a byte buffer, by its suffix array and Burrows-Wheeler transform.

Suffixes that share their first bytes are neighbours in sorted order.  Where
such a group ends is found without comparing suffixes: the interval of all
suffixes that begin with a string is extended to the left by each byte that the
transform holds in it, which gives the intervals of the strings that are one
byte longer.  Going breadth first, the end of an interval is met for the first
time when the strings are one byte longer than the common prefix there; so
prefixes come out by increasing length, an interval whose end is known already
needs no further look, and the search stops at the length that is asked for.
"""

from __future__ import annotations

import numpy as np


def _eight_bytes(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as numbers in the same order."""
    return np.ndarray(len(raw), ">u8", np.concatenate([raw, np.zeros(8, np.uint8)]), strides=(1,)).astype(np.uint64)


def sorted_suffixes(raw: np.ndarray, length: int) -> np.ndarray:
    """Where each suffix begins, in order of their first ``length`` bytes (8 at least)."""
    n, width = len(raw), 8
    key = _eight_bytes(raw)
    order = np.argsort(key)
    at, key = np.arange(n), key[order]  # places in the order that are not settled, and what they are sorted by
    rank = np.zeros(n + length, np.int64)  # nothing follows the last suffix
    while True:
        new = np.append(True, key[1:] != key[:-1])
        rank[order[at]] = at[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))] + 1
        if width >= length:
            return order
        at = at[~(new & np.append(new[1:], True))]  # the others share their first bytes with no other suffix
        if not len(at):
            return order
        step = min(width, length - width)
        begin = order[at]
        key = rank[begin] * (n + 1) + rank[begin + step]
        sort = np.argsort(key)
        order[at], key = begin[sort], key[sort]
        width += step


def prefix_borders(raw: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Whether each sorted suffix shares fewer than ``length`` bytes (8 at least) with the one before; True at both ends."""
    n = len(raw)
    kind = np.int32 if n < 1 << 31 else np.int64
    place = np.empty(n, kind)
    place[order] = np.arange(n, dtype=kind)
    longer = place[order - 1]  # the suffix that is one byte of the transform longer
    first, of = raw[order], np.empty(n, kind)
    # prefixes of up to seven bytes can be read off; the search begins with the strings of eight
    eight = _eight_bytes(raw)[order]
    apart = eight[1:] ^ eight[:-1]
    border = np.ones(n + 1, bool)
    border[1:-1] = apart != 0
    last = np.flatnonzero(border[1:])
    new = np.append(apart[last[:-1]] < 256, False)  # seven bytes are shared at the end of the interval
    at = np.arange(n, dtype=kind)
    for _ in range(8, length):
        size = np.diff(last, prepend=-1)
        at = at[np.repeat(new, size)]
        interval = np.repeat(np.arange(new.sum(), dtype=kind), size[new])
        if not len(at):
            break
        at = longer[at]
        of[at] = interval
        at = np.sort(at)
        interval, byte = of[at], first[at]
        last = np.append(np.flatnonzero((np.diff(at) != 1) | (interval[1:] != interval[:-1]) | (byte[1:] != byte[:-1])), len(at) - 1)
        new = ~border[at[last] + 1]
        border[at[last[new]] + 1] = True
    return border


def first_equal(raw: np.ndarray, length: int) -> np.ndarray:
    """For each place, the first one from which the same ``length`` bytes begin.

    ``raw`` must end in a byte that occurs in no string of interest.
    """
    order = sorted_suffixes(raw, length)
    begin = np.flatnonzero(prefix_borders(raw, order, length)[:-1])
    first = np.empty(len(raw), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(order, begin), np.diff(np.append(begin, len(raw))))
    return first
