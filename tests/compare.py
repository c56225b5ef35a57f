"""Order-insensitive comparison of result rows, tolerant on floating point values."""

from __future__ import annotations

import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((type(v).__name__ != "float", repr(v) if not isinstance(v, float) else "") for v in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, Decimal) or isinstance(b, Decimal):
        return Decimal(a) == Decimal(b)
    return a == b


def assert_same_rows(actual, expected, float_cols=()):
    """Multisets of rows equal; columns listed in ``float_cols`` compare with a tolerance."""
    actual = [tuple(_norm(v) for v in r) for r in actual]
    expected = [tuple(_norm(v) for v in r) for r in expected]
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def exact_part(r):
        return tuple("" if i in float_cols else repr(v) for i, v in enumerate(r))

    a_sorted = sorted(actual, key=exact_part)
    e_sorted = sorted(expected, key=exact_part)
    for a, e in zip(a_sorted, e_sorted):
        assert exact_part(a) == exact_part(e), f"row {a} != {e}"
        for i in float_cols:
            assert _close(a[i], e[i]), f"column {i}: {a} != {e}"
