"""Compare a Spark DataFrame with a DuckDB reference query over the same
Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["encounters", "providers", "facilities", "diagnoses", "procedures"]


def data_dir(name: str) -> str:
    """A test data folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1, ...)."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            pass
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x) if not isinstance(x, (int, float)) else x) for x in row)


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def same_value(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        b = dt.datetime(b.year, b.month, b.day)
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        a = dt.datetime(a.year, a.month, a.day)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, con, sql: str, ordered: bool = False, rel: float = 1e-9) -> int:
    """Rows of ``spark_df`` equal the rows of ``sql`` (as multisets, or in
    order when ``ordered``), with column names equal. Returns the row count."""
    left = spark_df.toPandas()
    right = con.execute(sql).fetchdf()
    assert list(left.columns) == list(right.columns), (list(left.columns), list(right.columns))
    a, b = rows_of(left), rows_of(right)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    if not ordered:
        a, b = sorted(a, key=_key), sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        ok = all(same_value(p, q, rel) for p, q in zip(x, y))
        assert ok, f"row {i} differs:\n spark {x}\n duck  {y}"
    return len(a)
