"""Helpers for comparing a Spark query with its reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("maker_aliases", "rto_offices", "report_files", "loaded_facts", "registrations")


def duckdb_rows(sql_text: str, folder: str, tables=TABLES) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB over the folder's Parquet tables (as views) and return columns and rows."""
    import duckdb
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in tables:
            if os.path.exists(f"{folder}/{name}.parquet"):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        cur = con.execute(sql_text)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def compare(df: DataFrame, sql_text: str, folder: str, digits: int = 9) -> tuple[bool, str]:
    """True when the DataFrame and the SQL give the same columns and the same multiset of rows."""
    cols, expected = duckdb_rows(sql_text, folder)
    got = [tuple(r) for r in df.collect()]
    if [c.lower() for c in cols] != [c.lower() for c in df.columns]:
        return False, f"columns differ: {df.columns} vs {cols}"
    a, b = normalise(got, digits), normalise(expected, digits)
    if a == b:
        return True, f"{len(got)} rows"
    only_spark = list((a - b).elements())[:5]
    only_sql = list((b - a).elements())[:5]
    return False, f"{len(got)} vs {len(expected)} rows; only in Spark {only_spark}; only in SQL {only_sql}"
