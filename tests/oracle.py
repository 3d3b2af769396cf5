"""Compare a Spark DataFrame with the result of a DuckDB statement.

Rows are compared as multisets. Doubles are rounded to 6 decimals, arrays
and structs become tuples, timestamps become naive UTC ISO text.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

TABLES = ("train_reviews", "test_reviews", "review_lines", "clean_lines")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        r = round(value, digits)
        return 0.0 if r == 0 else r
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(norm(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if hasattr(value, "asDict"):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def spark_rows(df: DataFrame, digits: int = 6) -> tuple[list[str], Counter]:
    rows = df.collect()
    return list(df.columns), Counter(tuple(norm(v, digits) for v in row) for row in rows)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(norm(v, digits) for v in row) for row in cur.fetchall())


def compare(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6) -> list[str]:
    """Differences between the two results, empty when they agree."""
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    problems = []
    if s_cols != d_cols:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
    only_s = s_rows - d_rows
    only_d = d_rows - s_rows
    if only_s or only_d:
        problems.append(
            f"{sum(only_s.values())} rows only in Spark (e.g. {list(only_s)[:3]}), "
            f"{sum(only_d.values())} only in DuckDB (e.g. {list(only_d)[:3]}); "
            f"{sum(s_rows.values())} vs {sum(d_rows.values())} rows"
        )
    return problems
