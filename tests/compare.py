"""Comparing Spark results with reference rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import duckdb

TABLES = ("page_archive", "team_matches", "fixtures", "player_seasons", "appearances")


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a reference statement with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row: Sequence) -> tuple:
    return tuple((v is None, str(type(v)), v if not isinstance(v, (tuple, list)) else str(v))
                 for v in (_norm(x) for x in row))


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence], tol: float = 1e-9) -> None:
    got = sorted((tuple(r) for r in actual), key=_sort_key)
    want = sorted((tuple(r) for r in expected), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w), f"row {i}: {len(g)} columns, expected {len(w)}"
        for j, (x, y) in enumerate(zip(g, w)):
            assert _close(x, y, tol), f"row {i} column {j}: {x!r} != {y!r}\n got  {g}\n want {w}"
