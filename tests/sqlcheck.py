"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["behavior_events", "access_events", "login_events", "adclick_events", "cdn_events", "order_events",
          "order_cdc", "visit_events", "call_events", "marketing_events", "kv_rows", "kv_ops", "customer",
          "orders", "nation"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)))
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 6))
    if isinstance(v, dict):
        return ("m", tuple(sorted((str(k), str(x)) for k, x in v.items())))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = []
    for r in df.select(*cols).collect():
        row = []
        for f, v in zip(df.schema.fields, r):
            if isinstance(f.dataType, T.TimestampType) and v is not None:
                row.append(("ts", int(v)))
            elif isinstance(f.dataType, T.MapType) and v is not None:
                row.append(_norm(dict(v)))
            else:
                row.append(_norm(v))
        out.append(tuple(row))
    return out


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    rel = con.sql(sql)
    names = rel.columns
    sel = ", ".join(
        f"epoch_us({c}) AS {c}" if str(t).upper().startswith("TIMESTAMP") else c
        for c, t in zip(names, rel.types))
    rows = con.sql(f"SELECT {sel} FROM ({sql})").fetchall()
    out = []
    for r in rows:
        row = []
        for c, t, v in zip(names, rel.types, r):
            if str(t).upper().startswith("TIMESTAMP") and v is not None:
                row.append(("ts", int(v)))
            else:
                row.append(_norm(v))
        out.append(tuple(row))
    return out


def _key(row):
    return tuple((k, "" if v is None else str(v)) for k, v in row)


def compare(spark_df: DataFrame, con, sql: str) -> tuple[bool, str]:
    a = sorted(spark_rows(spark_df), key=_key)
    b = sorted(duck_rows(con, sql, spark_df.columns), key=_key)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        if x != y:
            return False, f"first difference: spark {x} vs sql {y}"
    return True, f"{len(a)} rows equal"
