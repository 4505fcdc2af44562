"""Comparison helpers: run reference SQL in DuckDB over the same Parquet
tables and compare row multisets with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import Column
from pyspark.sql import functions as F

TABLES = [
    "tracking",
    "tracking_messages",
    "tracking_writes",
    "job",
    "company",
    "master_publisher",
    "hourly_report",
]


def exact(amount: Column) -> Column:
    """The parts of an amount below 10**18 as one decimal."""
    unit = F.lit(10**12).cast("decimal(13,0)")
    high = F.coalesce(amount["high"].cast("decimal(6,0)"), F.lit(0).cast("decimal(6,0)"))
    return F.when(amount.isNotNull(), high * unit + amount["low"])


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, expected_rows, columns=None):
    cols = columns or spark_df.columns
    got = normalized(tuple(r[c] for c in cols) for r in spark_df.collect())
    want = normalized(expected_rows)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)


def duck_rows(tables_dir: str, sql: str, columns: list[str]):
    con = duck(tables_dir)
    rel = con.sql(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return rel.fetchall()


def _exact(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return _norm(v) if not isinstance(v, float) else v


def _coarse(row):
    return tuple((x is None, str(type(x)), round(x, 3) if isinstance(x, float) else (x if x is not None else 0)) for x in row)


def assert_rows(got_rows, want_rows):
    """Compare two row collections as multisets; floats within 1e-9 relative."""
    got = sorted((tuple(_exact(v) for v in r) for r in got_rows), key=_coarse)
    want = sorted((tuple(_exact(v) for v in r) for r in want_rows), key=_coarse)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), (g, w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
