"""Compare a Spark job's result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["feed_shows", "photo_shows", "note_shows", "post_texts", "image_classes", "post_topics", "embeddings"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def canon(rows, digits=9):
    out = [tuple(_norm(x, digits) for x in r) for r in rows]
    return sorted(out, key=repr)


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_rows_match(got_rows, expected_rows, digits: int = 6, tol: float = 1e-9):
    """Multiset equality; floats are sorted by a rounded value and compared with a tolerance."""
    got = sorted(((canon([r], digits)[0], tuple(_norm(x, 15) for x in r)) for r in got_rows), key=lambda p: repr(p[0]))
    exp = sorted(((canon([r], digits)[0], tuple(_norm(x, 15) for x in r)) for r in expected_rows), key=lambda p: repr(p[0]))
    assert len(got) == len(exp), (len(got), len(exp))
    diffs = [(g[1], e[1]) for g, e in zip(got, exp) if not _close(g[1], e[1], tol)]
    assert not diffs, diffs[:5]


def assert_matches(df, data_dir: str, sql: str, digits: int = 6):
    cols, expected = sql_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    assert_rows_match(df.collect(), expected, digits)
