"""Comparison helpers for tests: order-insensitive equality of Spark and DuckDB results."""

from __future__ import annotations

import collections
import datetime
import decimal

import duckdb

TABLES = ("ledger", "roster", "posting_rules", "legacy_ledger", "txn_requests", "member_requests",
          "member_patches")


def norm(v):
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(df):
    return collections.Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_on(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def sql_rows(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, collections.Counter(tuple(norm(x) for x in r) for r in cur.fetchall())


def assert_same(df, con, sql: str):
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    missing = list((expected - got).items())[:5]
    extra = list((got - expected).items())[:5]
    assert got == expected, f"missing {missing}; unexpected {extra}"
