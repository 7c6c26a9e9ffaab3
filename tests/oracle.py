"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x) if not isinstance(x, float) else (False, "f", x) for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, f"{x:.4f}" if isinstance(x, float) else str(x)) for x in r))


def assert_same(df, base_dir: str, sql: str, tol: float = 1e-6) -> None:
    cols, expected = duck_rows(base_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalized(tuple(r) for r in df.collect())
    exp = normalized(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=tol, abs_tol=tol), (g, e)
            else:
                assert a == b, (g, e)
