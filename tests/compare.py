"""Compare a Spark result with DuckDB rows as multisets, tolerant to float noise."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from marquee.schemas import TABLES
from marquee.sources.tables import table_path


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, con, sql: str) -> None:
    rel = con.sql(sql)
    cols = [d[0] for d in rel.description]
    assert spark_df.columns == cols, (spark_df.columns, cols)
    expected = rel.fetchall()
    got = [tuple(r) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    for digits in (6, 3):
        a, b = normalise(got, digits), normalise(expected, digits)
        if a == b:
            return
    only_got = list((a - b).items())[:5]
    only_exp = list((b - a).items())[:5]
    raise AssertionError(f"rows differ\nonly in job: {only_got}\nonly in SQL: {only_exp}")
