"""Row comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``root`` registered as a view under its name."""
    con = duckdb.connect()
    for name in sorted(os.listdir(root)):
        if name.endswith(".parquet"):
            con.execute(
                f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(root, name)}')"
            )
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return v
        return v
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10]
    if isinstance(v, (int,)):
        return v
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(actual, expected, rel=1e-9, abs_tol=1e-6):
    """Compare two row lists as multisets; floats within a tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a = sorted(actual, key=_sort_key)
    e = sorted(expected, key=_sort_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float) and not (math.isinf(va) or math.isinf(ve)):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def compare_with_sql(df, root: str, sql: str, **tol):
    """Run ``sql`` in DuckDB over the tables of ``root`` and compare with ``df``."""
    cols, expected = rows_of_duck(duck(root), sql)
    assert list(df.columns) == list(cols), (df.columns, cols)
    actual = rows_of_spark(df)
    # Sort floats stably: round for the sort key only.
    assert_same_rows(actual, expected, **tol)


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame(rows_of_spark(df), columns=df.columns)
