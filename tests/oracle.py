"""Helpers comparing a job's rows with DuckDB running reference SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0 else v
    if isinstance(v, bool):
        return v
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, int):
        return float(v)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _key(row) -> str:
    # Sort on everything but floats, then on floats at low precision, so tiny
    # summation-order differences cannot reorder rows.
    return repr(tuple(float(f"{v:.5g}") if isinstance(v, float) else v for v in row))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def same_rows(got, expected) -> list:
    """Pairs of rows that differ once both sides are sorted; empty if equal."""
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(a) != len(b):
        return [("row count", len(a), len(b))]
    return [(x, y) for x, y in zip(a, b) if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y))]


def assert_same_rows(spark_df, base_dir: str, sql: str) -> None:
    cols, expected = duck_rows(base_dir, sql)
    got = spark_df.collect()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    mismatches = same_rows(got, expected)
    assert not mismatches, mismatches[:3]
