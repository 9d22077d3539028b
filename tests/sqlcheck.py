"""Comparing a Spark result with SQL that states it, run by DuckDB over the same Parquet tables."""

import collections
import datetime as dt
import math
import os

import duckdb


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    return value


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    return columns, [tuple(_norm(v) for v in row) for row in result.fetchall()]


def spark_rows(df):
    return df.columns, [tuple(_norm(v) for v in row) for row in df.collect()]


def assert_same(df, tables_dir: str, sql: str):
    got_cols, got = spark_rows(df)
    want_cols, want = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in got_cols] == [c.lower() for c in want_cols]
    g, w = collections.Counter(got), collections.Counter(want)
    assert g == w, (list((g - w).items())[:3], list((w - g).items())[:3])
    assert len(got) > 0
