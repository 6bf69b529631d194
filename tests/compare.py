"""Comparison of Spark results with results DuckDB computes from the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("sale_report", "sale_report_updates", "state_lookup")


def duckdb_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with the input tables of ``data_dir`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(value, digits: int):
    """Comparable form of a value; floats keep ``digits`` significant digits,
    since sums of doubles depend on the order of addition."""
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.{digits}g}") + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v, digits)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, bytes):
        return value.decode()
    return value


def normalize(rows, digits: int = 10) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str):
    return con.execute(sql).fetchall()


def diff(spark_result, duck_result, digits: int = 10, limit: int = 5) -> str:
    """Empty when both multisets of rows are equal; else a short report."""
    a, b = normalize(spark_result, digits), normalize(duck_result, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (
        f"spark rows={sum(a.values())} sql rows={sum(b.values())}\n"
        f"only in spark: {only_a}\nonly in sql: {only_b}"
    )
