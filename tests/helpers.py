"""Comparing a Spark result with an independent statement of it."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = (
    "observations",
    "municipalities",
    "population",
    "packages",
    "coded_births",
    "landing_files",
    "file_receipts",
    "registry_log",
)


DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


SF = tables("sf0.01")
ODD = tables("odd")
TABLE_SETS = [SF, ODD] if os.path.isdir(ODD) else [SF]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def sql_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    res = duck(tables_dir).execute(sql)
    return [c[0] for c in res.description], res.fetchall()


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(r[c] for c in cols) for r in df.collect()]


def same_rows(got: list[tuple], expected: list[tuple], digits: int = 6, ordered: bool = False) -> bool:
    g = [tuple(norm(v, digits) for v in r) for r in got]
    e = [tuple(norm(v, digits) for v in r) for r in expected]
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    if g != e:
        gs, es = set(g), set(e)
        print("only in result:", list(gs - es)[:5])
        print("only in expected:", list(es - gs)[:5])
        print("counts:", len(g), len(e))
    return g == e


def assert_matches_sql(df, tables_dir: str, sql: str, digits: int = 6, ordered: bool = False) -> None:
    cols, expected = sql_rows(tables_dir, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    assert same_rows(spark_rows(df), expected, digits, ordered)


def close(a, b, tol: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return abs(a - b) <= tol * max(1.0, abs(b))


__all__ = ["assert_matches_sql", "close", "datetime", "duck", "same_rows", "spark_rows", "sql_rows"]
