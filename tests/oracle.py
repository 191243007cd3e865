"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

TABLES = ("bronze_fares", "fare_responses", "route_entries", "hubs")


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    def one(x):
        if x is None:
            return (1, "", "")
        if isinstance(x, float):
            return (0, "f", f"{round(x, 4):.4f}")
        return (0, type(x).__name__, str(x))

    return tuple(one(x) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    out = []
    for r in rows:
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return df.columns, out


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _json_norm(cols, rows, json_columns):
    idx = [cols.index(c) for c in json_columns]
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True, ensure_ascii=False)
        out.append(tuple(r))
    return out


def assert_same(df, sql: str, tables_dir: str, ordered: bool = False, json_columns=()) -> int:
    """Assert the Spark DataFrame and DuckDB statement give the same multiset of rows.

    ``json_columns`` hold JSON text and are compared as parsed values.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    s_rows = _json_norm(s_cols, s_rows, json_columns)
    d_rows = _json_norm(d_cols, d_rows, json_columns)
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    assert len(s) == len(d), f"row count {len(s)} vs {len(d)}"
    if not ordered:
        s = sorted(s, key=_key)
        d = sorted(d, key=_key)
    for i, (a, b) in enumerate(zip(s, d)):
        assert len(a) == len(b)
        assert all(close(x, y) for x, y in zip(a, b)), f"row {i}: spark {a} != duckdb {b}"
    return len(s)
