"""Multiset comparison of a Spark result with a DuckDB reference result."""

from collections import Counter
import datetime
import decimal
import math

import duckdb

TABLES = ["rating_lines", "title_lines", "reviews", "staged_ratings", "file_arrivals", "rating_feed"]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df):
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_sql(sf_dir, sql):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return Counter(tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall())


def diff(a: Counter, b: Counter, limit=5):
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"spark-only {only_a}\nsql-only {only_b}"
