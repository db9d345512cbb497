"""Comparison of Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB with every table of ``table_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(table_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM "
                        f"read_parquet('{os.path.join(table_dir, f)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def assert_same_rows(got, want) -> None:
    got, want = rows(got), rows(want)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert len(a) == len(b), f"{a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) \
                    and not isinstance(x, bool) and not isinstance(y, bool):
                assert abs(x - y) <= 1e-6 * max(1.0, abs(y)), f"{a} vs {b}"
            else:
                assert x == y, f"{a} vs {b}"
