"""Compare a Spark result with the reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)) if v is not None else "", v if v is not None else 0)
                 for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-7,
                     abs_tol: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a_rows = sorted([tuple(_norm(v) for v in r) for r in actual.itertuples(index=False)], key=_sort_key)
    e_rows = sorted([tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)], key=_sort_key)
    for ra, re_ in zip(a_rows, e_rows):
        for col, va, ve in zip(actual.columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                assert va is not None and ve is not None or va is ve, (col, ra, re_)
                if va is not None:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), (col, ra, re_)
            else:
                assert va == ve, (col, ra, re_)
