"""Helpers to compare a Spark result with a DuckDB result, order-insensitively."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

TABLES = ("reviews", "review_feed", "heldout_ratings", "score_requests", "stop_words")

# Columns that identify a row when a result has float columns that must be
# compared with a tolerance; other results are matched on all non-float columns.
MATCH_KEYS = {
    "clean_reviews": ["review_id"],
    "rejected_reviews": ["review_id"],
}


def data_folder() -> str:
    """The folder that holds the test tables."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and isinstance(v[0], tuple) and len(v[0]) == 2 and not isinstance(v, tuple):
            return tuple(sorted((k, _norm(x)) for k, x in v))
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, key=None, tol: float = 1e-9):
    """Assert equal multisets of rows; floats compared to a relative tolerance.

    Rows are matched by ``key`` columns when given, else by all non-float columns.
    """
    columns = list(spark_df.columns)
    got = rows(spark_df.toPandas(), columns)
    exp = rows(expected, columns)
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    if key is None:
        sample = got[0] if got else ()
        key_idx = [i for i, v in enumerate(sample) if not isinstance(v, float)]
    else:
        key_idx = [columns.index(k) for k in key]

    def sort_key(r):
        return _key([r[i] for i in key_idx]) + _key(r)

    got.sort(key=sort_key)
    exp.sort(key=sort_key)
    for g, e in zip(got, exp):
        assert _close(g, e, tol), f"mismatch: got {g} expected {e}"
