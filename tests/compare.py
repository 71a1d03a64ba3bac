"""Helpers to compare a Spark result with the DuckDB reference SQL of the same job."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

from starmart.reference_sql import sql_for

RAW_TABLES = (
    "employee", "store_customer", "invoice", "invoice_line", "track", "media_type", "genre",
    "playlist", "playlist_track", "album", "artist", "album_revision",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET threads TO 4")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def normalize(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    out.sort(key=lambda r: tuple((x is None, str(x)) for x in r))
    return out


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def reference_rows(source_dir: str, job: str):
    con = duck(source_dir)
    try:
        return con.execute(sql_for(job)).fetchall(), [d[0] for d in con.description]
    finally:
        con.close()


def assert_same(df, source_dir: str, job: str, float_tol: float = 1e-9):
    got = normalize(spark_rows(df))
    ref, ref_cols = reference_rows(source_dir, job)
    want = normalize(ref)
    assert list(df.columns) == ref_cols, (df.columns, ref_cols)
    assert len(got) == len(want), (job, len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None and math.isclose(
                    float(a), float(b), rel_tol=1e-6, abs_tol=float_tol), (job, g, w)
            else:
                assert a == b, (job, g, w)
