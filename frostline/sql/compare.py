"""Run a statement with DuckDB over an archive folder and compare rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

TABLES = ("dly_lines", "station_lines", "report_requests")


def duckdb_rows(archive_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{archive_dir}/{table}.parquet')")
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    return names, result.fetchall()


def normalise(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    return value


def multiset(rows) -> Counter:
    return Counter(tuple(normalise(v) for v in row) for row in rows)


def differences(expected: Counter, actual: Counter, limit: int = 5) -> str:
    missing = list((expected - actual).elements())[:limit]
    extra = list((actual - expected).elements())[:limit]
    return f"missing {missing} extra {extra}"
