"""Helpers to compare a Spark result with a DuckDB result as a multiset of rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def duckdb_over(landing_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ["landing_files", "movement_rows", "coherence_rules"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{landing_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def spark_rows(df) -> list[tuple]:
    return normalized(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, normalized(rel.fetchall())
