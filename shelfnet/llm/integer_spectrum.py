"""Eigenvalues and eigenvectors of a symmetric whole-number matrix, without rounding until the end.

The characteristic polynomial is found modulo many primes (Hessenberg form)
and put together by Chinese remainders. All its roots are real, so the sign
changes of its coefficients, moved to a point, count the roots beyond that
point exactly. Eigenvectors come from inverse iteration in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np

#: Eigenvalues closer than the trace / 2**RESOLUTION count as one.
RESOLUTION = 192


def primes_below(limit: int = 1 << 31) -> Iterator[int]:
    """Primes in falling order; below 2**31 a product of two residues fits a signed 64-bit number."""
    small = np.ones(math.isqrt(limit) + 1, dtype=bool)
    for i in range(2, math.isqrt(len(small)) + 1):
        if small[i]:
            small[i * i :: i] = False
    divisors = np.flatnonzero(small)[2:]
    for n in range(limit - 1, 1, -1):
        inner = divisors[: np.searchsorted(divisors, math.isqrt(n), side="right")]
        if (n % inner).all():
            yield n


def polynomial_bound(matrix: list[list[int]]) -> int:
    """No coefficient of the characteristic polynomial of a positive semidefinite matrix exceeds this."""
    size, trace = len(matrix), sum(row[i] for i, row in enumerate(matrix))
    return max(math.comb(size, k) * (-(-trace // size)) ** k for k in range(size + 1))


def polynomial_modulo(matrix: list[list[int]], prime: int) -> list[int]:
    """Coefficients of det(x - matrix) modulo a prime, lowest first."""
    h = np.array([[x % prime for x in row] for row in matrix], dtype=np.int64)
    size = len(h)
    for k in range(size - 2):
        below = np.flatnonzero(h[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + below[0]
        h[[k + 1, pivot]] = h[[pivot, k + 1]]
        h[:, [k + 1, pivot]] = h[:, [pivot, k + 1]]
        factor = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factor[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factor % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), dtype=np.int64)  # row k: polynomial of the leading k x k part
    leading[0, 0] = 1
    path = np.zeros(0, dtype=np.int64)  # products of the entries below the diagonal, up to column k
    for k in range(size):
        if k:
            path = np.append(path, 1) * h[k, k - 1] % prime
        own = np.roll(leading[k], 1) - h[k, k] * leading[k] % prime
        leading[k + 1] = (own - ((h[:k, k] * path % prime)[:, None] * leading[:k] % prime).sum(axis=0)) % prime
    return leading[size].tolist()


def joined_remainders(parts: list[tuple[int, list[int]]]) -> list[int]:
    """Signed whole numbers from their lists of remainders, given as (prime, remainders)."""
    product = math.prod(p for p, _ in parts)
    weights = [product // p * pow(product // p, -1, p) for p, _ in parts]
    sums = (sum(w * r for w, r in zip(weights, column)) % product for column in zip(*(r for _, r in parts)))
    return [x - product if 2 * x > product else x for x in sums]


def _roots_beyond(polynomial: list[int], at: int) -> int:
    """Number of roots greater than ``at``, repeated ones counted as often as they occur."""
    moved = list(polynomial)
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += at * moved[j + 1]
    signs = [x > 0 for x in moved if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _positive_at(polynomial: list[int], at: int) -> bool:
    value = 0
    for c in reversed(polynomial):
        value = value * at + c
    return value > 0


def largest_roots(polynomial: list[int], limit: int, wanted: int) -> list[tuple[int, int]]:
    """The largest positive roots as (rounded up root, how often), falling, until ``wanted`` are found.

    All roots must be real and at most ``limit``.
    """
    found: list[tuple[int, int]] = []
    open_parts = [(0, limit, _roots_beyond(polynomial, 0), 0)]  # roots in (low, high], with the counts beyond both ends
    while open_parts and sum(n for _, n in found) < wanted:
        low, high, beyond_low, beyond_high = open_parts.pop()
        count = beyond_low - beyond_high
        if count == 1:
            upper = beyond_high % 2 == 0  # the polynomial's sign right of this root
            while high - low > 1:
                middle = (low + high) // 2
                value_positive = _positive_at(polynomial, middle)
                low, high = (low, middle) if value_positive == upper else (middle, high)
        if count and high - low == 1:
            found.append((high, count))
        elif count:
            middle = (low + high) // 2
            beyond = _roots_beyond(polynomial, middle)
            open_parts += [(low, middle, beyond_low, beyond), (middle, high, beyond, beyond_high)]
    return found


def _unit(vector: np.ndarray, bits: int) -> np.ndarray:
    length = math.isqrt(int((vector * vector).sum()))
    return np.array([(int(x) << bits) // max(length, 1) for x in vector], dtype=object)


def null_vectors(matrix: np.ndarray, count: int, bits: int) -> list[np.ndarray]:
    """``count`` orthogonal vectors of length 2**bits that an almost singular whole-number matrix takes close to zero."""
    size = len(matrix)
    upper, order, factors = matrix.copy(), [], []
    for k in range(size):  # elimination with row exchanges; factors have ``bits`` binary places
        pivot = k + max(range(size - k), key=lambda i: abs(upper[k + i, k]))
        upper[[k, pivot]] = upper[[pivot, k]]
        if not upper[k, k]:
            upper[k, k] = 1
        factor = np.array([(int(x) << bits) // upper[k, k] for x in upper[k + 1 :, k]], dtype=object)
        upper[k + 1 :, k:] -= (factor[:, None] * upper[k, k:]) >> bits
        order.append(pivot)
        factors.append(factor)
    found: list[np.ndarray] = []
    for number in range(count):
        vector = np.array([1 << bits if i % count == number else (i * i + number) % 7 << (bits - 3) for i in range(size)], dtype=object)
        for _ in range(3):
            for k in range(size):
                vector[[k, order[k]]] = vector[[order[k], k]]
                vector[k + 1 :] -= (factors[k] * vector[k]) >> bits
            for k in range(size - 1, -1, -1):
                rest = int(vector[k] << bits) - int((upper[k, k + 1 :] * vector[k + 1 :]).sum())
                vector[k] = rest // upper[k, k]
            for other in found * 2:
                vector = vector - ((other * ((vector * other).sum() >> bits)) >> bits)
            vector = _unit(vector, bits)
        found.append(vector)
    return found


def principal_components(matrix: list[list[int]], polynomial: list[int], wanted: int) -> tuple[list[Fraction], np.ndarray]:
    """Largest positive eigenvalues, falling, and their unit eigenvectors as the columns of a matrix.

    ``matrix`` is positive semidefinite and ``polynomial`` its characteristic
    polynomial. An eigenvector's first largest entry is positive; a repeated
    eigenvalue gets an orthogonal set. There are fewer than ``wanted`` where
    the matrix has a smaller rank.
    """
    size, trace = len(matrix), sum(row[i] for i, row in enumerate(matrix))
    places = max(0, RESOLUTION - trace.bit_length())
    scaled = [c << (places * (size - k)) for k, c in enumerate(polynomial)]
    roots = largest_roots(scaled, trace << places, min(wanted, size)) if trace else []
    whole = np.array([[int(x) << places for x in row] for row in matrix], dtype=object)
    values, vectors = [], []
    for root, count in roots:
        shifted = whole.copy()
        shifted[range(size), range(size)] -= root
        for vector in null_vectors(shifted, count, RESOLUTION):
            entries = np.array([float(Fraction(int(x), 1 << RESOLUTION)) for x in vector])
            largest = np.flatnonzero(np.abs(entries) >= np.abs(entries).max() * (1 - 1e-9))[0]
            values.append(Fraction(root, 1 << places))
            vectors.append(entries * np.sign(entries[largest]))
    return values[:wanted], np.array(vectors[:wanted]).reshape(-1, size).T
