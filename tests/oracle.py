"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os
from collections import Counter

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, json_cols_idx=False):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else "nan"
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _parse_json_cols(rows, idx):
    out = []
    for r in rows:
        r = list(r)
        for i in idx:
            if r[i] is not None:
                r[i] = json.dumps(json.loads(r[i]), sort_keys=True)
        out.append(tuple(r))
    return out


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(df, base_dir: str, sql: str, json_cols=(), ordered=False):
    got = spark_rows(df)
    want = [tuple(r) for r in duck(base_dir).execute(sql).fetchall()]
    cols = df.columns
    idx = [cols.index(c) for c in json_cols]
    if idx:
        got, want = _parse_json_cols(got, idx), _parse_json_cols(want, idx)
    g = [tuple(_norm(x) for x in r) for r in got]
    w = [tuple(_norm(x) for x in r) for r in want]
    if ordered:
        assert g == w, f"first diff: {next(((a, b) for a, b in zip(g, w) if a != b), None)}"
        return
    cg, cw = Counter(g), Counter(w)
    missing = list((cw - cg).elements())[:5]
    extra = list((cg - cw).elements())[:5]
    assert not missing and not extra, f"{len(g)} vs {len(w)} rows; missing {missing}; extra {extra}"
