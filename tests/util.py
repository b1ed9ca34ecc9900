"""Helpers to compare Spark results with plain-Python expectations as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, tuple):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def dicts_of(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def assert_same(df, expected_rows, cols=None):
    cols = cols or df.columns
    got = rows_of(df, cols)
    exp = dicts_of(expected_rows, cols)
    missing = exp - got
    extra = got - exp
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
