"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["tickets", "risk_trees", "training_runs", "ticket_requests", "wordpiece_vocab"]


def normalise(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return "nan" if math.isnan(value) else value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(normalise(v) for v in value)
    return value


def _sort_key(row):
    def k(v):
        if isinstance(v, float):
            return ("f", float(f"{v:.6g}"))
        return (type(v).__name__, repr(v))
    return tuple(k(v) for v in row)


def same(a, b, tol: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, float) and isinstance(b, int) and not isinstance(b, bool):
        return math.isclose(a, float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(b, float) and isinstance(a, int) and not isinstance(a, bool):
        return math.isclose(float(a), b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, tol) for x, y in zip(a, b))
    return a == b


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(normalise(v) for v in r) for r in cur.fetchall()]
    con.close()
    return names, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(normalise(v) for v in r) for r in df.collect()]


def assert_same_rows(df, base_dir: str, sql: str, tol: float = 1e-9, ignore: tuple = ()) -> None:
    """Same rows in any order; ``ignore`` names columns left out (where ties make them free)."""
    s_names, s_rows = spark_rows(df)
    d_names, d_rows = duckdb_rows(base_dir, sql)
    assert s_names == d_names, (s_names, d_names)
    keep = [i for i, n in enumerate(s_names) if n not in ignore]
    s_rows = [tuple(r[i] for i in keep) for r in s_rows]
    d_rows = [tuple(r[i] for i in keep) for r in d_rows]
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    s_sorted, d_sorted = sorted(s_rows, key=_sort_key), sorted(d_rows, key=_sort_key)
    for s, d in zip(s_sorted, d_sorted):
        assert same(s, d, tol), (s, d)
