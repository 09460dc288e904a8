"""Comparing a Spark result with the same report written in plain SQL.

The SQL runs in DuckDB over views named after the input tables, each view
reading ``<root>/<name>.parquet``.  Rows are compared as multisets after
normalising values that the two engines represent differently.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from larder.sources.schemas import TABLES


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (decimal.Decimal, float, int)):
        return ("num", round(float(v), 5))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None).isoformat())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(spark_df, root: str, sql: str, max_show: int = 5) -> int:
    """Assert the Spark result equals the SQL result; returns the row count."""
    cols, expected = duck_rows(root, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (
        spark_df.columns, cols)
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(expected)
    if got != want:
        extra = list((got - want).items())[:max_show]
        missing = list((want - got).items())[:max_show]
        raise AssertionError(
            f"results differ: {sum((got - want).values())} unexpected rows, "
            f"{sum((want - got).values())} missing rows\nunexpected: {extra}\nmissing: {missing}")
    return sum(got.values())
