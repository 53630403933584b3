"""Comparing a Spark result with an expected result, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(type(x).__name__), x) for x in row)


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(got, want, rel=1e-9):
    """Rows equal as multisets, floats within ``rel``; sorted on a normalised key."""
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=lambda r: _key(tuple(round(x, 6) if isinstance(x, float) else x for x in r)))
    w = sorted(want, key=lambda r: _key(tuple(round(x, 6) if isinstance(x, float) else x for x in r)))
    for i, (a, b) in enumerate(zip(g, w)):
        assert len(a) == len(b)
        for j, (x, y) in enumerate(zip(a, b)):
            assert _close(x, y, rel), f"row {i} col {j}: {x!r} != {y!r}\n got {a}\nwant {b}"
