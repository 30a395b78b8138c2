"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

TABLES = ["raw_fuel_prices", "feed_payloads", "retailers"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral_value() else str(v))
    if isinstance(v, float):
        return ("f", repr(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("D", v.isoformat())
    if v is None:
        return ("n", "")
    return ("s", str(v))


def normalised(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalised(spark_df.collect())
    want = normalised(expected)
    if got != want:
        got_set, want_set = set(got), set(want)
        missing = [r for r in want if r not in got_set]
        extra = [r for r in got if r not in want_set]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; missing {missing[:3]}; extra {extra[:3]}")
