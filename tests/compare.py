"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb


def duckdb_rows(sql: str, data_dir: str, tables=("invoice_lines", "lifetime_summaries", "workbook_files")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else v) for v in row)


def _close(a, b, rel):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def compare(spark_names, spark_rows, duck_names, duck_rows, rel=1e-9, key=None):
    """Return None when equal, else a short description of the first difference."""
    if list(spark_names) != list(duck_names):
        return f"columns differ: {spark_names} vs {duck_names}"
    if len(spark_rows) != len(duck_rows):
        return f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}"
    if key is not None:
        idx = [spark_names.index(k) for k in key]
        def sort(r):
            return tuple(_key([r[i] for i in idx]))
    else:
        sort = _key
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=sort)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=sort)
    for ra, rb in zip(a, b):
        for name, va, vb in zip(spark_names, ra, rb):
            if not _close(va, vb, rel):
                return f"{name}: {va!r} vs {vb!r} in {ra} / {rb}"
    return None
