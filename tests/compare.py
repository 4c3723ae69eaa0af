"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if isinstance(v, datetime.datetime):
        return ("t", v.replace(tzinfo=None))
    if isinstance(v, datetime.date):
        return ("d", v)
    return ("s", v)


def _key(row):
    return tuple((x is None, str(_norm(x)[1]) if x is not None else "") for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" and nb[0] == "n":
        x, y = na[1], nb[1]
        return x == y or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return na == nb


def assert_same_rows(spark_rows, duck_rows, columns=None, limit_report=5):
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} differing rows ({columns}); first: {bad[:limit_report]}"
