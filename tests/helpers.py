"""Multiset comparison of Spark results with reference rows.

Rows are put in a canonical order (floats rounded coarsely only for
sorting) and then compared pairwise, floats within a relative 1e-9, so
sums taken in a different order still agree.
"""

import datetime as dt
import math


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(v):
    if isinstance(v, float):
        return (1, "nan" if math.isnan(v) else f"{round(v, 5):.5f}")
    if isinstance(v, tuple):
        return (2, tuple(_sort_key(x) for x in v))
    if v is None:
        return (0, "")
    return (3, repr(v))


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def _exact_part(row):
    return tuple(_sort_key(v) if not isinstance(v, float) else None for v in row)


def _greedy_match(a, b):
    """Rows of ``a`` and ``b`` paired within tolerance; returns leftovers."""
    groups = {}
    for r in b:
        groups.setdefault(_exact_part(r), []).append(r)
    left = []
    for r in a:
        pool = groups.get(_exact_part(r), [])
        for i, cand in enumerate(pool):
            if _close(r, cand):
                pool.pop(i)
                break
        else:
            left.append(r)
    rest = [r for pool in groups.values() for r in pool]
    return left, rest


def assert_same_multiset(got, want, show=10):
    a = sorted((_norm(tuple(r)) for r in got), key=_sort_key)
    b = sorted((_norm(tuple(r)) for r in want), key=_sort_key)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return
    extra, missing = _greedy_match(a, b)
    if extra or missing or len(a) != len(b):
        raise AssertionError(f"rows differ: {len(a)} got, {len(b)} wanted\n"
                             f"extra: {extra[:show]}\nmissing: {missing[:show]}")
