"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_rows(sql: str, data_dir: str, tables=("yellow_trips", "green_trips", "taxi_zones")):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0) for x in row)


def normalized(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_rows, duck_rows, context=""):
    a = normalized(spark_rows)
    b = normalized(duck_rows)
    assert len(a) == len(b), f"{context}: {len(a)} rows from Spark, {len(b)} from SQL"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-9), f"{context}: {ra} != {rb}"
            else:
                assert x == y, f"{context}: {ra} != {rb}"
