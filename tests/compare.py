"""Order-insensitive comparison of a Spark result with DuckDB rows."""

from __future__ import annotations

import math


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def rows_of(df, digits: int = 6) -> list[tuple]:
    cols = df.columns
    return sorted((tuple(norm(r[c], digits) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(norm(x, digits) for x in r) for r in res.fetchall()), key=repr)


def close(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def same_rows(got: list[tuple], want: list[tuple], tol: float = 1e-6) -> bool:
    if len(got) != len(want):
        return False
    return all(len(g) == len(w) and all(close(x, y, tol) for x, y in zip(g, w)) for g, w in zip(got, want))
