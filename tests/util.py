"""Helpers to compare query output as multisets."""

import datetime as dt
import math
from collections import Counter

import duckdb

RAW_TABLES = ["circuits", "races", "constructors", "drivers", "results", "pit_stops",
              "lap_times", "qualifying", "api_pages"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return norm(v.item())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in records)


def spark_rows(df) -> Counter:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(sql: str, raw_dir: str, columns=None) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    rel = con.sql(sql)
    if columns is not None:
        rel = rel.select(*[f'"{c}"' for c in columns])
    return rows_of(rel.fetchall())
