"""Comparison of a Spark result with reference rows, order-free and float-tolerant."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["sale_rows", "stock_snapshots", "staff_reviews", "header_map", "partner_sheets", "partner_headers"]


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, int):
        return int(v)
    return v


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    return a == b


def _sort_key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "",
                  round(v, 6) if isinstance(v, float) else v) for v in row)


def compare(spark_df, ref: pd.DataFrame, rel: float = 1e-6) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    problems = []
    cols = spark_df.columns
    if list(ref.columns) != cols:
        problems.append(f"columns differ: {cols} vs {list(ref.columns)}")
        ref = ref[[c for c in cols if c in ref.columns]]
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in ref.itertuples(index=False, name=None)]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    gs, ws = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(gs, ws):
        if not all(_close(a, b, rel) for a, b in zip(g, w)):
            problems.append(f"row differs: {g} vs {w}")
            if len(problems) > 5:
                break
    return problems
