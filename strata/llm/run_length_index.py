"""A run-length index of a small collection of texts, and the matches it streams.

Suffixes of all texts are sorted; the characters before them, in that order, form the Burrows-Wheeler
transform, which in repetitive collections falls into few runs.  Only at the two ends of a run is the
match with the neighbouring suffix measured and kept.  Everywhere inside a run a match is one character
shorter than at the position before it in the text, so one pass over the texts restores the longest
match of every position from the samples.
"""

from __future__ import annotations

import numpy as np

# Symbols of 9 bits that fit the first sort key.
_FIRST = 7


def _first_keys(symbols: np.ndarray) -> np.ndarray:
    padded = np.concatenate([symbols, np.zeros(_FIRST, symbols.dtype)]).astype(np.uint64)
    keys = np.zeros(len(symbols), np.uint64)
    for i in range(_FIRST):
        keys = (keys << np.uint64(9)) | padded[i : i + len(symbols)]
    return keys


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Order of all suffixes by prefix doubling; symbol 0 ends a text, and no comparison goes beyond it."""
    n = len(symbols)
    ends = np.flatnonzero(symbols == 0)
    to_end = (ends[np.searchsorted(ends, np.arange(n))] - np.arange(n)).astype(np.int32)
    keys = _first_keys(symbols)
    order = np.argsort(keys, kind="stable")
    fresh = np.ones(n, bool)
    fresh[1:] = (keys[order[1:]] != keys[order[:-1]]) | (to_end[order[1:]] < _FIRST)
    del keys
    slots, rank, width = np.arange(n), np.empty(n, np.int64), _FIRST
    while True:
        groups = np.maximum.accumulate(np.where(fresh, slots, 0))
        rank[order[slots]] = groups
        tied = ~fresh
        tied[:-1] |= ~fresh[1:]
        slots, groups = slots[tied], groups[tied]
        if not len(slots):
            return order
        own = order[slots]
        # Tied suffixes hold no end within the width compared so far, so the rest of each lies in its own text.
        keys = (groups << 32) | rank[own + width]
        by_key = np.argsort(keys, kind="stable")
        keys, own = keys[by_key], own[by_key]
        order[slots] = own
        fresh = np.ones(len(slots), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | (to_end[own[1:]] < 2 * width)
        width *= 2


def _common_prefix(symbols: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, up to the end of either text."""
    length, going = np.zeros(len(a), np.int64), np.arange(len(a))
    while len(going):
        x, y = symbols[a[going] + length[going]], symbols[b[going] + length[going]]
        going = going[(x == y) & (x != 0)]
        length[going] += 1
    return length


def longest_matches(texts: list[bytes]) -> np.ndarray:
    """For each byte of the texts, each followed by one end mark: how long a string starting there also starts elsewhere."""
    marked = b"".join([t + b"\0" for t in texts])
    symbols = np.frombuffer(marked, np.uint8).astype(np.uint16) + np.uint16(1)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols[ends] = 0
    order = suffix_array(symbols)
    before = symbols[order - 1].astype(np.int64)
    starts = before == 0
    before[starts] = -1 - order[starts]
    edge = np.flatnonzero(before[1:] != before[:-1]) + 1
    lengths = _common_prefix(symbols, order[edge - 1], order[edge])
    place = np.arange(len(symbols))
    reach = np.zeros((2, len(symbols)), np.int64)
    reach[0, order[edge]] = order[edge] + lengths
    reach[1, order[edge - 1]] = order[edge - 1] + lengths
    return np.maximum(np.maximum.accumulate(reach, axis=1).max(0) - place, 0)
