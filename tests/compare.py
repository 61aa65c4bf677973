"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("change_events", "change_events_v2", "event_changes", "wiki_snapshot")


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{tables_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return _norm(v.asDict(), digits)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def multiset(rows, cols, digits=6, skip=()):
    keep = [i for i, c in enumerate(cols) if c not in skip]
    return Counter(tuple(_norm(r[i], digits) for i in keep) for r in rows)


def _split(rows, cols, skip):
    """Rows keyed by their non-float values, each with its float values."""
    keep = [i for i, c in enumerate(cols) if c not in skip]
    out = {}
    for r in rows:
        key = tuple(_norm(r[i], 12) if not isinstance(r[i], float) else "f" for i in keep)
        key = tuple(repr(k) for k in key)
        out.setdefault(key, []).append(tuple(r[i] for i in keep if isinstance(r[i], float)))
    return out


def _close(a, b) -> bool:
    return all((x is None and y is None) or (x is not None and y is not None and (
        (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6)))
        for x, y in zip(a, b))


def same_rows(got, expected, cols, skip=()) -> bool:
    a, b = _split(got, cols, skip), _split(expected, cols, skip)
    if a.keys() != b.keys():
        return False
    return all(len(a[k]) == len(b[k]) and all(_close(x, y) for x, y in zip(sorted(a[k]), sorted(b[k])))
               for k in a)


def assert_same(spark_df, sql: str, tables_dir: str, skip=(), digits=6):
    cols, expected = duckdb_rows(sql, tables_dir)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    if same_rows(got, expected, cols, skip):
        return
    a, b = multiset(got, cols, digits, skip), multiset(expected, cols, digits, skip)
    if a != b:
        extra = list((a - b).items())[:5]
        missing = list((b - a).items())[:5]
        raise AssertionError(
            f"{sum(a.values())} rows vs {sum(b.values())} expected; "
            f"unexpected {extra}; missing {missing}")
