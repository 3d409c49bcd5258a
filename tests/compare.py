"""Comparing job results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f")
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, int) and not isinstance(v, bool):
        return v
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def duck_rows(sql: str, tables_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, rows_of(res.fetchall())


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, rows_of([tuple(r) for r in df.collect()])


def assert_same(df, sql: str, tables_dir: str) -> None:
    s_cols, s = spark_rows(df)
    d_cols, d = duck_rows(sql, tables_dir)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    only_spark = s - d
    only_duck = d - s
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in the job, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in the SQL, e.g. {list(only_duck)[:3]}"
    )
