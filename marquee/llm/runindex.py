"""A run-length index over short texts: which of their windows occur more than once.

All suffixes are sorted by doubling.  In repetitive texts the characters before
the sorted suffixes (the Burrows-Wheeler transform) form few runs.  Inside a run
the match of a suffix with its neighbour is one shorter than that of the suffix
before it in the text, so matches are measured at the ends of runs only and
streamed along the texts from there.
"""

from __future__ import annotations

import numpy as np

_SYMBOLS = 7  # nine-bit symbols in one sort key


def _ranks(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1].astype(np.int64) + 1


def _match_lengths(levels: list[tuple[int, np.ndarray]], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``a`` and ``b``, end marks included."""
    a, b, length = a.copy(), b.copy(), np.zeros(len(a), np.int64)
    last = len(levels[0][1]) - 1
    for width, rank in reversed(levels):
        same = rank[np.minimum(a, last)] == rank[np.minimum(b, last)]
        length += width * same
        a += width * same
        b += width * same
    return length


def _streamed(sampled: np.ndarray, at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Values measured at positions ``at``, each carried on to the right, one less per step."""
    known = np.zeros(size, np.int64)
    known[at] = values
    source = np.maximum.accumulate(np.where(sampled, np.arange(size), 0))
    return known[source] - (np.arange(size) - source)


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, whether the window of ``length`` bytes at each start occurs at another place too."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes + 1) - 1  # one end mark after each text
    size = int(ends[-1]) + 1
    symbols = np.zeros(size + _SYMBOLS, np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes + 1)
    inside = np.ones(size, bool)
    inside[ends] = False
    symbols[:size][inside] = np.frombuffer(b"".join(texts), np.uint8).astype(np.int64) + 1
    room = ends[owner] - np.arange(size)  # symbols before the end mark
    keys = np.zeros(size, np.int64)
    for i in range(_SYMBOLS):
        keys = keys << 9 | np.where(room > i, symbols[i:size + i], 0)
    levels = [(w, keys >> 9 * (_SYMBOLS - w)) for w in (1, 2, 4)]
    levels.append((_SYMBOLS, _ranks(keys)))
    width = _SYMBOLS
    while width <= sizes.max():
        rank = levels[-1][1]
        after = np.where(room > width, rank[np.minimum(np.arange(size) + width, size - 1)], 0)
        levels.append((2 * width, _ranks(rank * (size + 1) + after)))
        width *= 2
    order = np.argsort(levels[-1][1], kind="stable")
    before = np.where(order > 0, symbols[order - 1], 0)
    changes = (before[1:] != before[:-1]) | (before[1:] == 0)
    match = np.zeros(size, np.int64)
    for neighbour, head in ((np.r_[order[0], order[:-1]], np.r_[True, changes]), (np.r_[order[1:], order[-1]], np.r_[changes, True])):
        sampled = np.zeros(size, bool)
        sampled[order[head]] = True
        values = np.where(order[head] == neighbour[head], 0, _match_lengths(levels, order[head], neighbour[head]))
        match = np.maximum(match, _streamed(sampled, order[head], np.minimum(values, room[order[head]]), size))
    hit = match >= length
    return [hit[end - n:max(end - n, end - length + 1)] for end, n in zip(ends, sizes, strict=True)]
