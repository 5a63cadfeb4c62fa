"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ("book_files", "posting_lines", "search_log", "weather_raw", "sample_values",
          "moment_partials")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables of ``tables_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def as_bag(rows, digits: int = 12) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def diff(spark_rows, duck_rows_, digits: int = 12) -> tuple[Counter, Counter]:
    """Rows only in the Spark result, and rows only in the DuckDB result."""
    a, b = as_bag(spark_rows, digits), as_bag(duck_rows_, digits)
    return a - b, b - a
