"""Helpers that compare Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral_value() else str(v.normalize())
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(norm(v) for v in r) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    cols, expected = duck_rows(con, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    actual = spark_rows(spark_df)
    if ordered:
        assert actual == expected
    else:
        diff_a = Counter(actual) - Counter(expected)
        diff_e = Counter(expected) - Counter(actual)
        assert not diff_a and not diff_e, (list(diff_a.items())[:5], list(diff_e.items())[:5], len(actual), len(expected))
