"""Comparison of result tables from Spark and from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("surface_lines", "year_archives", "printed_results", "month_snapshots", "twin_requests")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        return v.tolist()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def normalise(row: tuple) -> tuple:
    return tuple(_norm(v) for v in row)


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.to_dict("records")]


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], rel: float = 1e-9) -> None:
    """Equal as multisets; floats compared with a relative tolerance."""
    spark_rows = [normalise(r) for r in spark_rows]
    sql_rows = [normalise(r) for r in sql_rows]
    assert len(spark_rows) == len(sql_rows), (len(spark_rows), len(sql_rows))
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None, (x, y)
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-9), (x, y)
            else:
                assert u == v, (x, y)
