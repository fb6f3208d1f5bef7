"""Row-set comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd

from skumargin.sources.sheets import SHEETS


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck_for(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in (*SHEETS, "supplier_order_sheet"):
        con.execute("CREATE VIEW {0} AS SELECT * FROM read_parquet('{1}/{0}.parquet')".format(name, folder))
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    if v is pd.NA:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.date()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, duck_df: pd.DataFrame) -> None:
    """Equal multisets of rows, floats compared with a tight relative tolerance."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(duck_df.columns), (list(got.columns), list(duck_df.columns))
    left = sorted(rows_of(got), key=_key)
    right = sorted(rows_of(duck_df), key=_key)
    assert len(left) == len(right), (len(left), len(right))
    bad = [(a, b) for a, b in zip(left, right) if not _close(a, b)]
    assert not bad, bad[:5]
