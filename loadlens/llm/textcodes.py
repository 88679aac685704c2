"""Vectorised views of one text: folded code points, q-gram and word hashes.

All hashes are 64-bit and depend only on the text, so every executor computes
the same values.
"""

from __future__ import annotations

import functools

import numpy as np

SPACE = 32
_ODD = np.uint64(0x9E3779B97F4A7C15)  # 2^64 / golden ratio, made odd
_BASE = 0xD6E8FEB86659FD93  # odd multiplier of the rolling polynomials


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def seeds(n: int, start: int = 1) -> np.ndarray:
    """``n`` fixed pseudo-random odd numbers."""
    return mix(np.arange(start, start + n, dtype=np.uint64) * _ODD) | np.uint64(1)


@functools.cache
def _fold_table(letters_only: bool) -> np.ndarray:
    keep = str.isalpha if letters_only else str.isalnum
    table = np.full(0x110000, SPACE, np.uint32)
    for i in range(0x110000):
        c = chr(i)
        if keep(c):
            low = c.lower()
            table[i] = ord(low) if len(low) == 1 else i
    return table


def codes(text: str) -> np.ndarray:
    """Code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def fold(text: str, letters_only: bool = False) -> np.ndarray:
    """Lower-cased code points with every run of other characters as one space, none at the ends."""
    return fold_with_positions(text, letters_only)[0]


def fold_with_positions(text: str, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """``fold`` and, for each folded code point, its offset in ``text``."""
    c = _fold_table(letters_only)[codes(text)]
    word = c != SPACE
    at = np.flatnonzero(word | np.concatenate(([False], word[:-1])))
    if len(at) and c[at[-1]] == SPACE:
        at = at[:-1]
    return c[at], at


def qgrams(c: np.ndarray, q: int) -> np.ndarray:
    """Hash of every window of ``q`` code points, by doubling partial windows."""
    if len(c) < q:
        return np.empty(0, np.uint64)
    part, size = c.astype(np.uint64) + np.uint64(1), 1
    out, done = None, 0
    n = len(c) - q + 1
    while True:
        if q & size:
            shift = np.uint64(pow(_BASE, size, 1 << 64))
            piece = part[done:done + n]
            out = piece.copy() if out is None else out * shift + piece
            done += size
        if size * 2 > q:
            return out
        step = np.uint64(pow(_BASE, size, 1 << 64))
        part = part[:-size] * step + part[size:]
        size *= 2


@functools.cache
def _byte_values() -> tuple[np.ndarray, np.ndarray]:
    """A random value for each byte, ASCII letters case-folded, 0 for white space; and the white-space flags."""
    space = np.zeros(256, bool)
    space[[9, 10, 11, 12, 13, 32]] = True
    values = seeds(256, 1000)
    values[65:91] = values[97:123]
    values[space] = 0
    return values, space


class _Powers:
    """Powers of the polynomial base and of its inverse, grown to the longest text seen."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            size = max(n, 2 * len(self.up))
            base, inverse = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
            base[0] = inverse[0] = 1
            self.up, self.down = np.multiply.accumulate(base), np.multiply.accumulate(inverse)
        return self.up, self.down


_powers = _Powers()


def words(text: str) -> np.ndarray:
    """Hash of every word: a run of characters other than ASCII white space, A-Z taken as a-z."""
    b = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    values, space = _byte_values()
    gap = np.concatenate(([True], space[b], [True]))
    edge = np.flatnonzero(gap[1:] != gap[:-1])
    if not len(edge):
        return np.empty(0, np.uint64)
    start, end = edge[::2], edge[1::2]
    up, down = _powers.upto(len(b) + 1)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[b] * up[:len(b)], dtype=np.uint64)))
    return mix((total[end] - total[start]) * down[start])


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the text's ``n``-word shingles.

    A text with fewer words is one shingle; a text without words has none.
    """
    w = words(text) if text else np.empty(0, np.uint64)
    if not len(w):
        return w
    size = min(n, len(w))
    factor = seeds(size, 2000 + 100 * size)
    h = np.zeros(len(w) - size + 1, np.uint64)
    for i in range(size):
        h += w[i:i + len(h)] * factor[i]
    return np.unique(mix(h))
