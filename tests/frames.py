"""Comparing a Spark result with an expected table, row for row.

Rows are matched after sorting on every column; doubles must agree within a
relative and absolute tolerance, nulls must match nulls (NaN counts as null),
arrays are compared element by element.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (float, np.floating)):
        return None if math.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, repr(type(x)), x if not isinstance(x, tuple) else repr(x)) for x in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) or isinstance(b, tuple):
        return isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and all(
            _close(x, y, rel, abs_) for x, y in zip(a, b)
        )
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def differences(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9, show: int = 5) -> list[str]:
    """Human-readable differences between two tables (empty when they agree)."""
    out = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} != {list(want.columns)}"]
    cols = list(want.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    if len(g) != len(w):
        out.append(f"row counts differ: {len(g)} != {len(w)}")
        gs, ws = set(map(repr, g)), set(map(repr, w))
        out += [f"only in result: {r}" for r in sorted(gs - ws)[:show]]
        out += [f"only expected: {r}" for r in sorted(ws - gs)[:show]]
        return out
    for a, b in zip(g, w):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            out.append(f"row differs: {a} != {b}")
            if len(out) >= show:
                break
    return out
