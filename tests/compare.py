"""Compare a Spark result with the same result computed by DuckDB over the same Parquet files."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = ("offices", "employees", "customers", "products", "order_headers", "order_details", "payments")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", float(v))
    if v is None:
        return ("0",)
    if isinstance(v, dict):
        return ("l", tuple(_norm(x) for x in v.values()))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def _close(a, b) -> bool:
    if a[0] == "n" and b[0] == "n":
        x, y = a[1], b[1]
        return x == y or math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def _sort_key(row):
    return tuple((k[0], round(k[1], 4)) if k[0] == "n" else k for k in row)


def assert_same_rows(df, expected_cols, expected_rows, ordered: bool = False) -> None:
    """Compare a DataFrame with expected rows: same column names, same rows as a bag (or in
    order when ``ordered``), numbers equal within a tiny tolerance."""
    assert df.columns == list(expected_cols), (df.columns, expected_cols)
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got.sort(key=_sort_key)
        want.sort(key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        assert len(g) == len(w) and all(_close(a, b) for a, b in zip(g, w)), f"row {i}: {g} != {w}"


def assert_matches_sql(df, source_dir: str, sql: str, ordered: bool = False) -> None:
    cols, rows = duckdb_rows(source_dir, sql)
    assert_same_rows(df, cols, rows, ordered)
