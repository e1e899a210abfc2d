"""Comparing a Spark result with a DuckDB statement of the same result, as multisets of rows.

Floating-point values are compared with a relative tolerance: the two engines
sum in different orders, so means can differ in the last bits.
"""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

TABLES = ["campaign_data", "item_data", "coupon_item_mapping", "customer_demographics",
          "customer_transactions", "train_offers", "test_offers"]


def duck(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the raw tables of ``folder`` registered as views."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(folder) / (t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float | np.floating):
        return None if math.isnan(v) else float(v)
    if isinstance(v, bool | np.bool_ | np.integer):
        return int(v)
    if isinstance(v, dt.datetime):
        return v.date().isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list | tuple | np.ndarray):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 3):.3f}"))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def sorted_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(df: DataFrame, con, sql: str) -> None:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    assert cols == df.columns, f"columns differ: {df.columns} vs {cols}"
    expected = sorted_rows(cur.fetchall())
    got = sorted_rows(df.collect())
    assert len(got) == len(expected), f"row counts differ: {len(got)} vs {len(expected)}"
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
