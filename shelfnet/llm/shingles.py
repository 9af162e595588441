"""Vectorised word hashing for many texts at once.

``shingle_sets`` turns a batch of UTF-8 texts into their sets of hashed word
shingles without a Python loop over words: the batch is one byte array, word
borders come from a white-space mask, and word hashes are differences of one
running polynomial sum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)

#: A-Z to a-z, every other byte unchanged.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Space and the control characters tab to carriage return separate words.
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[32, *range(9, 14)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class WordHasher:
    """Hashes the words of a batch; keeps the power tables between batches."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def __call__(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start offset and hash of every word of a byte array, A-Z lowered."""
        if len(data) >= len(self._up):
            size = 1 << int(len(data) + 1).bit_length()
            self._up, self._down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        edge = np.flatnonzero(np.diff(_IS_SPACE[data], prepend=True, append=True))
        start, end = edge[0::2], edge[1::2]
        total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * self._up[: len(data)], out=total[1:])
        return start, mix((total[end] - total[start]) * self._down[start])


@dataclass
class ShingleSets:
    """Sets of a batch, one after the other: ``values[offset[i]:offset[i + 1]]`` belongs to text i."""

    values: np.ndarray
    offset: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offset)


def shingle_sets(texts: list[bytes | None], width: int, hasher: WordHasher) -> ShingleSets:
    """Distinct ``width``-word shingles of each text as sorted 64-bit hashes.

    A text of fewer words, but not none, has its whole word sequence as one
    shingle; null and blank texts have empty sets.
    """
    sizes = np.array([len(t) + 1 if t else 1 for t in texts], dtype=np.int64)
    first_byte = np.concatenate(([0], np.cumsum(sizes)))
    data = np.frombuffer(b" ".join(t or b"" for t in texts) + b" ", dtype=np.uint8)
    start, word = hasher(data)
    first_word = np.searchsorted(start, first_byte)
    owner = np.repeat(np.arange(len(texts)), np.diff(first_word))
    place = np.arange(len(word)) - first_word[owner]
    left = first_word[owner + 1] - np.arange(len(word))
    begins = (left >= width) | (place == 0)
    at = np.flatnonzero(begins)
    value = np.zeros(len(at), dtype=np.uint64)
    for k in range(width):
        inside = left[at] > k
        nxt = np.where(inside, word[np.minimum(at + k, max(len(word) - 1, 0))], np.uint64(k + 1))
        value = mix(value * _STEP + nxt)
    of = owner[at]
    order = np.lexsort((value, of))
    value, of = value[order], of[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (of[1:] != of[:-1])
    value, of = value[new], of[new]
    return ShingleSets(value, np.searchsorted(of, np.arange(len(texts) + 1)))
