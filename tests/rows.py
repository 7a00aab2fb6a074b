"""Normalising query results so Spark and DuckDB rows compare as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Row


def norm(value):
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value).hex()
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def multiset(rows) -> list:
    return sorted((norm(r) for r in rows), key=repr)


def duck_rows(con, sql: str):
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def duck_connection(data_dir: str, tables=("log_records", "offset_writes", "out_listing",
                                           "leader_changes", "consumer_settings")):
    import duckdb
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def write_log_segments(log, path: str, segments: int) -> str:
    """Lay a log out as several files in record-time order, as a growing log has them."""
    log.repartitionByRange(segments, "timestamp", "offset").write.parquet(path)
    return path
