"""Order-insensitive comparison of Spark results with DuckDB reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from carelens.sources.schemas import RAW_TABLES

FLOAT_DIGITS = 6


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in (*RAW_TABLES, "raw_claims"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, FLOAT_DIGITS) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, con, sql: str, name: str) -> None:
    cols, expected = duck_rows(con, sql)
    got_df = spark_df.select(*cols) if set(cols) <= set(spark_df.columns) else spark_df
    assert list(spark_df.columns) == list(cols), f"{name}: columns {spark_df.columns} != {cols}"
    got = got_df.collect()
    exp_n, got_n = normalized(expected), normalized(got)
    if exp_n != got_n:
        missing = list((exp_n - got_n).elements())[:5]
        extra = list((got_n - exp_n).elements())[:5]
        raise AssertionError(
            f"{name}: {len(got)} rows vs {len(expected)} expected\n"
            f"  expected but missing: {missing}\n  unexpected: {extra}")
