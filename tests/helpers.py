"""Comparison helpers: run reference SQL in DuckDB and compare result multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from shopstay.sources.tables import COLUMNS, table_path


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in COLUMNS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).quantize(decimal.Decimal("0.001"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, folder: str, sql: str, min_rows: int = 0):
    cols, expected = duck_rows(folder, sql)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    g, e = normalise(got), normalise(expected)
    missing = e - g
    extra = g - e
    assert not missing and not extra, (
        f"{len(got)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
    assert len(got) >= min_rows
