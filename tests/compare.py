"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("tec_obs_lines", "tec_forecasts", "imf_drivers", "dst_index", "train_losses")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if hasattr(v, "as_tuple"):  # Decimal
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str, digits: int = 6):
    return sorted((tuple(_norm(x, digits) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    """Empty when equal, else a short description of the difference."""
    if spark_rows == duck_rows:
        return ""
    a, b = set(spark_rows), set(duck_rows)
    only_s = sorted(a - b, key=repr)[:limit]
    only_d = sorted(b - a, key=repr)[:limit]
    return f"spark {len(spark_rows)} rows, duckdb {len(duck_rows)} rows; only spark: {only_s}; only duckdb: {only_d}"
