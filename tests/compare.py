"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("care_measures", "measure_releases", "extract_files")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(folder, sql)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} duckdb {d_cols}"
    a, b = normalize(s_rows), normalize(d_rows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return (
        f"rows differ: spark {sum(a.values())} duckdb {sum(b.values())}; "
        f"only in spark {only_s}; only in duckdb {only_d}"
    )
