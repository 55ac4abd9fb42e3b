"""Helpers that compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

CRASH_TABLES = ["accidents", "accident_node", "road_node", "vehicle_info", "person_info",
                "accident_type_desc", "road_geometry"]


def data_dir(name: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``) or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in CRASH_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def normalise(rows, digits=6):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


def assert_same(spark_df, con, sql, ordered=False, digits=6):
    got = normalise(spark_rows(spark_df), digits)
    exp = normalise(duck_rows(con, sql), digits)
    if not ordered:
        got = sorted(got, key=_sort_key)
        exp = sorted(exp, key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for i, (g, e) in enumerate(zip(got, exp)):
        assert g == e, f"row {i}: {g} != {e}"
