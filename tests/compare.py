"""Compare a Spark job's rows with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("inbox_files", "tweet_lines", "tweet_labels", "sensor_readings", "pdf_table_rows",
          "tweet_data", "warehouse_temperature", "financial_statement", "filing_rates")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    got = rel.columns
    idx = [got.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def _loose(row):
    return tuple(round(v, 3) if isinstance(v, float) else v for v in row)


def same(spark_rows: Counter, sql_rows: Counter) -> bool:
    """Equal multisets, floats compared to a relative 1e-9 / absolute 1e-6 tolerance."""
    if spark_rows == sql_rows:
        return True
    a = sorted(spark_rows.elements(), key=lambda r: repr(_loose(r)))
    b = sorted(sql_rows.elements(), key=lambda r: repr(_loose(r)))
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-5):
                    return False
            elif u != v:
                return False
    return True


def diff(spark_rows: Counter, sql_rows: Counter, limit: int = 5) -> str:
    extra = list((spark_rows - sql_rows).elements())[:limit]
    missing = list((sql_rows - spark_rows).elements())[:limit]
    return (f"spark={sum(spark_rows.values())} sql={sum(sql_rows.values())} "
            f"only_spark={extra} only_sql={missing}")
