"""Compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("taxonomy", "sentiment_rows", "aspect_comments", "review_vectors",
          "evaluations", "decisions", "recommendations", "comment_feed",
          "label_edits", "aspect_edits", "review_views", "search_requests", "search_opens")


def data_dir(sf: str) -> str:
    """Folder of one scale of the test tables (TEST_DATA_DIR is required)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x, digits) for x in v)
    return v


def _key(t):
    return tuple((x is None, str(type(x)), str(x)) for x in t)


def spark_rows(df, digits: int = 9):
    return sorted((norm(tuple(r), digits) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, digits: int = 9):
    return sorted((norm(tuple(r), digits) for r in con.execute(sql).fetchall()), key=_key)


def assert_same(df, con, sql: str, digits: int = 9):
    got, want = spark_rows(df, digits), duck_rows(con, sql, digits)
    assert len(got) == len(want), f"rows: spark {len(got)} vs duckdb {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i} differs:\n spark {a}\n duck  {b}"
