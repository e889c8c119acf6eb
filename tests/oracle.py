"""Compare a Spark result with the same query stated in DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(records, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in records),
        key=lambda t: tuple((x is None, str(x)) for x in t),
    )


def assert_same(spark_df, sql: str, tables_dir: str, key: list[str], tol: float = 1e-9):
    """Row count, column names and every value (numbers within ``tol``) must agree."""
    columns = spark_df.columns
    got = [r.asDict(recursive=True) for r in spark_df.collect()]
    con = duck(tables_dir)
    exp_df = con.sql(sql).df()
    assert list(exp_df.columns) == columns, (list(exp_df.columns), columns)
    exp = exp_df.to_dict("records")
    assert len(got) == len(exp), (len(got), len(exp))
    keyed_got = {tuple(_norm(r[k]) for k in key): r for r in got}
    assert len(keyed_got) == len(got), "key is not unique in the Spark result"
    bad = []
    for r in exp:
        k = tuple(_norm(r[c]) for c in key)
        g = keyed_got.get(k)
        if g is None:
            bad.append(("missing", k))
            continue
        for c in columns:
            if not _close(_norm(g[c]), _norm(r[c]), tol):
                bad.append((k, c, _norm(g[c]), _norm(r[c])))
    assert not bad, bad[:10]
