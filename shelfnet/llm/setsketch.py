"""Set sketches: mergeable registers that estimate how similar two sets are.

Register i of a set holds, on a logarithmic scale, the smallest of the
exponential random values that the set's elements draw for it. The registers
of a union are the maxima of both sets' registers. Equal registers are the
more likely the more elements two sets share, which makes runs of registers
usable as bucket keys.
"""

from __future__ import annotations

import numpy as np

from shelfnet.llm.shingles import ShingleSets

#: Ratio between neighbouring register values, and the rate of the exponential values: sets of
#: one to 10**9 elements then fall inside the 256 values of a byte.
SCALE, RATE = 1.1, 20.0


class SetSketch:
    """Sketches with ``registers`` registers of one byte each."""

    def __init__(self, registers: int, seed: int = 20) -> None:
        rng = np.random.default_rng(seed)
        self.registers = registers
        self._factor = rng.integers(0, 1 << 63, registers, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(self, sets: ShingleSets) -> np.ndarray:
        """One row of registers a set; all zeros for an empty set."""
        out = np.zeros((len(sets.sizes), self.registers), dtype=np.uint8)
        full = np.flatnonzero(sets.sizes)
        if len(full):
            least = np.empty((self.registers, len(full)), dtype=np.uint64)
            for i, factor in enumerate(self._factor):
                np.minimum.reduceat(sets.values * factor, sets.offset[full], out=least[i])
            draw = -np.log1p(-(least.T + 0.5) / 2.0**64) / RATE
            out[full] = np.clip(np.floor(1 - np.log(draw) / np.log(SCALE)), 0, 255)
        return out


def _greater(x: np.ndarray) -> np.ndarray:
    """Chance that a register of one set is above the other's; x: the share of the union only in the first."""
    return -np.log1p(-np.clip(x, 1e-9, 1) * (SCALE - 1) / SCALE) / np.log(SCALE)


def log_likelihood(above, below, equal, size, sizes, jaccard: float) -> np.ndarray:
    """Joint log-likelihood of a similarity, given how many registers are above, below and equal."""
    u = size / (size + sizes)
    up, down = _greater(u - (1 - u) * jaccard), _greater((1 - u) - u * jaccard)
    return above * np.log(up) + below * np.log(down) + equal * np.log(np.maximum(1 - up - down, 1e-9))


def plausible(sketch: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, jaccard: float) -> np.ndarray:
    """Which of ``others`` may reach the similarity ``jaccard`` with ``sketch``.

    Compares the likelihood of ``jaccard`` with that of three quarters of it. At 130 registers the
    margin loses about one in a million of the pairs with a similarity of exactly 0.8.
    """
    above, below = (sketch > others).sum(1), (sketch < others).sum(1)
    equal = len(sketch) - above - below
    args = above, below, equal, size, sizes
    fits = log_likelihood(*args, jaccard) - log_likelihood(*args, 0.75 * jaccard) > -10
    return fits & (np.minimum(size, sizes) >= jaccard * np.maximum(size, sizes))
