"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

LANDING_TABLES = ("upload_files", "upload_lines", "load_log")


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return value.normalize()
    return value


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def rows_of_duckdb(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDING_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    columns = list(rel.columns)
    return columns, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    only_spark = list((spark_rows - sql_rows).elements())[:limit]
    only_sql = list((sql_rows - spark_rows).elements())[:limit]
    return f"only in Spark: {only_spark}\nonly in SQL: {only_sql}"
