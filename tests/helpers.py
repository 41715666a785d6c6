"""Comparing Spark results with DuckDB statements of the same result, order-insensitively."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(tables_dir, f)}'")
    return con


def _norm(v, digits: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def rows(pdf: pd.DataFrame, digits: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(x, digits) for x in r) for r in pdf.itertuples(index=False)), key=repr)


def assert_same(spark_df, sql: str, tables_dir: str, drop: tuple[str, ...] = (), digits: int = 6) -> None:
    got = spark_df.toPandas()
    want = duck(tables_dir).execute(sql).df()
    assert list(got.columns) == list(want.columns)
    got, want = got.drop(columns=list(drop)), want.drop(columns=list(drop))
    a, b = rows(got, digits), rows(want, digits)
    assert len(a) == len(b), (len(a), len(b))
    if a != b:
        extra, missing = set(a) - set(b), set(b) - set(a)
        raise AssertionError(f"only in Spark: {list(extra)[:3]}; only in SQL: {list(missing)[:3]}")
