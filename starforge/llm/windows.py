"""Hashes of words and of fixed-length word windows, for a whole batch of texts at once with numpy."""

from __future__ import annotations

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True

#: Odd 64-bit bases of the two polynomial hashes, and the inverse of the second.
_LETTER_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_WORD_INVERSE = pow(_WORD_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spreads each value over all 64 bits; equal values stay equal, different ones different."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def word_spans(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(joined bytes, first byte of each word, byte after it, number of the text it is in)."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    inside = ~_BLANK[data]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    begin, end = edge[::2], edge[1::2]
    limits = np.cumsum([len(t) + 1 for t in texts])
    return data, begin, end, np.searchsorted(limits, begin, "right")


def word_hashes(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    if not len(begin):
        return np.empty(0, np.uint64)
    data, begin = data[begin[0] :], begin - begin[0]
    place = np.arange(len(data)) - np.repeat(begin, np.diff(begin, append=len(data)))
    letters = np.where(_BLANK[data], 0, data.astype(np.uint64) + np.uint64(1)).astype(np.uint64)
    weights = _powers(_LETTER_BASE, int(place.max()) + 1)
    return mixed(np.add.reduceat(letters * weights[place], begin))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every `width` consecutive word hashes; empty if there are fewer.

    Each is the difference of two prefix sums, shifted back to a common power of the base.
    """
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(_WORD_BASE, len(words)), dtype=np.uint64)])
    return mixed((sums[width:] - sums[:n]) * _powers(_WORD_INVERSE, n))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` consecutive values."""
    have = 1
    while have * 2 <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    rest = width - have
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
