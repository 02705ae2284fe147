"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_bag(df) -> Counter:
    return bag(tuple(r) for r in df.collect())


def duck_bag(root: str, sql: str) -> Counter:
    con = duckdb_connection(root)
    return bag(con.execute(sql).fetchall())


def assert_same_bag(df, root: str, sql: str) -> None:
    got, want = spark_bag(df), duck_bag(root, sql)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(
            f"bags differ: spark {sum(got.values())} rows, duckdb {sum(want.values())} rows; "
            f"missing {missing}; extra {extra}"
        )
