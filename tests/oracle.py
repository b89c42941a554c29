"""Compare a Spark job's result with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["pdf_samples", "pdf_files", "model_scores", "feature_spec"]


def duck(tables: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _same(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return isinstance(a, list) and isinstance(b, list) and len(a) == len(b) and all(_same(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df[columns].itertuples(index=False, name=None)]


def compare(spark_df, sql: str, tables: str, key: list[str], rel: float = 1e-6, abs_: float = 1e-9, columns: list[str] | None = None):
    got = spark_df.toPandas()
    want = duck(tables, sql)
    cols = columns or list(got.columns)
    assert set(cols) <= set(want.columns), f"missing columns {set(cols) - set(want.columns)}"
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def keyed(df):
        out = {}
        for r in rows_of(df, cols):
            k = tuple(r[cols.index(c)] for c in key) if key else ()
            out.setdefault(k, []).append(r)
        return out

    g, w = keyed(got), keyed(want)
    assert set(g) == set(w), f"keys differ: {sorted(set(g) ^ set(w), key=str)[:5]}"
    bad = []
    for k in g:
        for rg, rw in zip(sorted(g[k], key=str), sorted(w[k], key=str)):
            for c, a, b in zip(cols, rg, rw):
                if not _same(a, b, rel, abs_):
                    bad.append((k, c, a, b))
    assert not bad, f"{len(bad)} values differ, first: {bad[:5]}"
