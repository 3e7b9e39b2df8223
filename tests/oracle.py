"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("places", "place_profiles", "place_metrics", "landings", "payloads", "forecasts")


def duckdb_rows(sql: str, base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, tuple) else (False, "t", str(x)) for x in row)


def assert_same_rows(df, sql: str, base_dir: str, columns=None):
    """The Spark DataFrame and the SQL give the same multiset of rows (floats to 1e-6)."""
    cols, expected = duckdb_rows(sql, base_dir)
    columns = columns or cols
    got = [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]
    idx = [cols.index(c) for c in columns]
    exp = [tuple(_norm(row[i]) for i in idx) for row in expected]
    got.sort(key=_key)
    exp.sort(key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    mismatches = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mismatches, f"{len(mismatches)} rows differ, e.g. {mismatches[:3]}"
