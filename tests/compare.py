"""Frame comparison used by the oracle tests."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if hasattr(a, "replace") and hasattr(b, "replace") and not isinstance(a, str):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def rows_of(df: pd.DataFrame, columns: Sequence[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, key: Sequence[str] | None = None, tol: float = 1e-6):
    """Same columns (names and order), same number of rows, equal rows up to ``tol``."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    cols = list(key) + [c for c in actual.columns if c not in (key or [])] if key else list(actual.columns)
    a, e = rows_of(actual, cols), rows_of(expected, cols)
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, tol) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
