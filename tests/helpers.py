"""Comparison of a Spark result with an expected table."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if value is pd.NaT or value is pd.NA:
        return None
    if isinstance(value, Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                     ordered: bool = False) -> None:
    """Same columns and the same multiset of rows; numbers equal within ``rel``."""
    assert list(actual.columns) == list(expected.columns), (actual.columns, expected.columns)
    a = rows_of(actual, actual.columns)
    e = rows_of(expected, expected.columns)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    if not ordered:
        a = sorted(a, key=_sort_key)
        e = sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        for col, va, ve in zip(actual.columns, ra, re_):
            if isinstance(va, (int, float)) and isinstance(ve, (int, float)) \
                    and not isinstance(va, bool) and not isinstance(ve, bool):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=1e-9), (i, col, ra, re_)
            elif isinstance(va, dt.date) and isinstance(ve, dt.date):
                if isinstance(va, dt.datetime) != isinstance(ve, dt.datetime):
                    va = va.date() if isinstance(va, dt.datetime) else va
                    ve = ve.date() if isinstance(ve, dt.datetime) else ve
                assert va == ve, (i, col, ra, re_)
            else:
                assert va == ve, (i, col, ra, re_)
