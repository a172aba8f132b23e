"""Compare a Spark result with reference SQL run on DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq

TABLES = ("calls_old", "calls_new", "outages_old", "outages_new", "municipality_names",
          "municipality_coords", "weather_lines")


def _weather_text(path: str) -> pd.DataFrame:
    """The archive lines decoded from Latin-1 (DuckDB decodes UTF-8 only)."""
    lines = pq.read_table(path).to_pandas()
    lines["text"] = [b.decode("latin-1") for b in lines.pop("line")]
    return lines


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    weather = os.path.join(folder, "weather_lines.parquet")
    if "weather_text" in sql and os.path.exists(weather):
        con.register("weather_text", _weather_text(weather))
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in (v.tolist() if isinstance(v, np.ndarray) else v))
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT
                               else x) for x in rec))
    return out


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    if not ordered:
        a, b = sorted(a, key=_sort_key), sorted(b, key=_sort_key)
    assert len(a) == len(b), (len(a), len(b))
    for i, (x, y) in enumerate(zip(a, b)):
        assert x == y, f"row {i}: spark={x} sql={y}"
