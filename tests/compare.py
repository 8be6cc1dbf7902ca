"""Comparing a Spark result with reference SQL run in DuckDB, as multisets."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("queue_messages", "video_records", "extraction_attempts", "extraction_audits",
          "category_audits", "video_details")


def duck(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if os.path.exists(f"{tables}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    return v


def rows_of(df, columns=None) -> list[tuple]:
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def diff(spark_rows, duck_rows, limit=5):
    a = collections.Counter(spark_rows)
    b = collections.Counter(tuple(_norm(v) for v in r) for r in duck_rows)
    extra, missing = a - b, b - a
    return sum(extra.values()), sum(missing.values()), list(extra)[:limit], list(missing)[:limit]


def assert_same(df, sql: str, tables: str, ignore: tuple[str, ...] = ()):
    cols, drows = duck(sql, tables)
    assert list(df.columns) == cols, f"columns {df.columns} != {cols}"
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    names = [cols[i] for i in keep]
    srows = rows_of(df, names)
    drows = [tuple(r[i] for i in keep) for r in drows]
    n_extra, n_missing, extra, missing = diff(srows, drows)
    assert n_extra == 0 and n_missing == 0, (
        f"{n_extra} unexpected rows, e.g. {extra}; {n_missing} missing rows, e.g. {missing}")
