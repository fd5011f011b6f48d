"""Run DuckDB SQL over a folder of Parquet tables and compare its rows with a DataFrame's."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(sf_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(sf_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    def one(x):
        if isinstance(x, float):
            return (False, "num", "nan" if math.isnan(x) else f"{x:.5e}")
        if isinstance(x, int) and not isinstance(x, bool):
            return (False, "int", f"{x:+030d}")
        return (x is None, str(type(x)), str(x))
    return tuple(one(x) for x in row)


def _close(u, v, tol):
    if isinstance(u, float) and isinstance(v, float) and math.isnan(u) and math.isnan(v):
        return True
    if isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
        return abs(u - v) <= tol * max(1.0, abs(u), abs(v))
    if isinstance(u, tuple) and isinstance(v, tuple):
        return len(u) == len(v) and all(_close(a, b, tol) for a, b in zip(u, v))
    return u == v


def compare(spark_rows, duck, tol=1e-7):
    """None when both sides hold the same rows (floats within ``tol``), else a description."""
    _, drows = duck
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in drows), key=_key)
    if len(a) != len(b):
        return f"row count {len(a)} vs {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(u, v, tol) for u, v in zip(x, y))]
    return None if not bad else f"{len(bad)} rows differ, first: {bad[0]}"
