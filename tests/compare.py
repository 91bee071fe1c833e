"""Row comparison of a Spark DataFrame with a DuckDB query, as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("num", "sub", "industry_lines"):
        path = Path(folder) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(value, digits: int = 9):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}")
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value != 0 else decimal.Decimal(0)
    if isinstance(value, (datetime.date, datetime.datetime)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v, digits) for v in value)
    if hasattr(value, "tolist"):
        return canonical(value.tolist(), digits)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in df.collect())


def sql_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    order = [names.index(c) for c in columns]
    return Counter(tuple(canonical(row[i]) for i in order) for row in rel.fetchall())


def assert_same_rows(df, con, sql: str) -> None:
    got = spark_rows(df)
    want = sql_rows(con, sql, df.columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}, unexpected e.g. {list(extra)[:3]}")
