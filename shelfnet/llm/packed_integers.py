"""Packed blocks of unsigned 32-bit integers (patched frame of reference).

Values are cut into blocks of 1024. A block stores its minimum, and the
distances from it in as many bits as nine tenths of them need. The high bits
of the larger ones follow as a list of exceptions. ``starts`` tells where the
packed bits of each block begin, so single blocks can be read.
"""

from __future__ import annotations

import struct

import numpy as np

BLOCK, PERCENTILE = 1024, 90
_HEAD = struct.Struct("<4Q")


def pack(values: np.ndarray) -> bytes:
    """Bytes that ``unpack`` turns back into the same values."""
    count = -(-len(values) // BLOCK)
    rows = np.zeros((count, BLOCK), dtype=np.uint32)
    rows.ravel()[: len(values)] = values
    if count:
        rows.ravel()[len(values) :] = values[-1]
    base = rows.min(axis=1) if count else np.zeros(0, np.uint32)
    rows -= base[:, None]
    usual = np.partition(rows, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100] if count else base
    width = np.frexp(usual.astype(np.float64))[1].astype(np.uint8)
    starts = np.concatenate(([0], np.cumsum(width.astype(np.int64) * (BLOCK // 8)))).astype("<u8")
    high = rows >> np.minimum(width, 31)[:, None] >> (width == 32)[:, None].astype(np.uint32)
    where = np.flatnonzero(high)
    bits = np.zeros(int(starts[-1]), dtype=np.uint8)
    for w in np.unique(width[width > 0]):
        at = np.flatnonzero(width == w)
        planes = np.stack([np.packbits(((rows[at] >> np.uint32(k)) & np.uint32(1)).astype(np.uint8), axis=1) for k in range(w)], axis=1)
        to = starts[at].astype(np.int64)[:, None] + np.arange(int(w) * (BLOCK // 8))
        bits[to] = planes.reshape(len(at), -1)
    parts = [base.astype("<u4"), width, starts, where.astype("<u8"), high.ravel()[where].astype("<u4"), bits]
    return _HEAD.pack(len(values), count, len(where), len(bits)) + b"".join(p.tobytes() for p in parts)


def unpack(data: bytes) -> np.ndarray:
    """The values that ``pack`` was given."""
    length, count, exceptions, size = _HEAD.unpack_from(data)
    at, parts = _HEAD.size, []
    for kind, n in (("<u4", count), ("u1", count), ("<u8", count + 1), ("<u8", exceptions), ("<u4", exceptions), ("u1", size)):
        parts.append(np.frombuffer(data, dtype=kind, count=n, offset=at))
        at += parts[-1].nbytes
    base, width, starts, where, high, bits = parts
    rows = np.zeros((count, BLOCK), dtype=np.uint32)
    for w in np.unique(width[width > 0]):
        of = np.flatnonzero(width == w)
        planes = bits[starts[of].astype(np.int64)[:, None] + np.arange(int(w) * (BLOCK // 8))].reshape(len(of), w, -1)
        total = np.zeros((len(of), BLOCK), dtype=np.uint32)
        for k in range(w):
            total |= np.unpackbits(planes[:, k], axis=1).astype(np.uint32) << np.uint32(k)
        rows[of] = total
    flat = rows.ravel()
    flat[where.astype(np.int64)] |= high << width[where.astype(np.int64) // BLOCK]
    rows += base[:, None]
    return flat[:length]
