"""Compare a Spark result with a SQL statement run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["spec_records", "api_responses", "snapshot_docs", "extract_runs", "request_grid", "catalog_loaded", "spec_sheets"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        items = list(v)
        if items and isinstance(items[0], tuple) and len(items[0]) == 2 and not isinstance(items[0][0], (list, dict)):
            return tuple(sorted((k, _norm(x, digits)) for k, x in items))
        return tuple(_norm(x, digits) for x in items)
    if v is pd.NA or v is pd.NaT:
        return None
    return v


def rows_of_spark(df, digits=4):
    cols = df.columns
    return sorted(
        (tuple(_norm(r[c], digits) for c in range(len(cols))) for r in df.collect()), key=repr
    ), cols


def rows_of_duck(con, sql, digits=4):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return sorted((tuple(_norm(v, digits) for v in row) for row in cur.fetchall()), key=repr), names


def assert_same(df, tables_dir: str, sql: str, digits: int = 4):
    got, gcols = rows_of_spark(df, digits)
    want, wcols = rows_of_duck(duck(tables_dir), sql, digits)
    assert gcols == wcols, f"columns differ: {gcols} vs {wcols}"
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    diffs = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[0]}"
