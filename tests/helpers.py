"""Comparison helpers shared by the tests."""

from __future__ import annotations

import math


def norm(v):
    """A hashable, order-free form of a value from Spark or DuckDB."""
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex()
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{norm(x)}" for k, x in v.items()) + "}"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(norm(x) for x in v) + "]"
    return str(v)


def spark_rows(df):
    return sorted(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql):
    return sorted(tuple(norm(x) for x in r) for r in con.sql(sql).fetchall())


def duck_connection(data_dir):
    import duckdb
    con = duckdb.connect()
    for t in ("gps_lines", "point_archive", "segment_archive"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
