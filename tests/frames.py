"""Comparison of Spark results with reference results as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd


def duck_connection(root: str, tables) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        series = out[col]
        if pd.api.types.is_datetime64_any_dtype(series):
            if getattr(series.dt, "tz", None) is not None:
                series = series.dt.tz_convert("UTC").dt.tz_localize(None)
            out[col] = series.astype("datetime64[us]").astype("int64").where(series.notna(), None)
        elif series.dtype == object:
            out[col] = series.map(_scalar)
    return out


def _scalar(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, datetime.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=datetime.timezone.utc)
        return int(value.timestamp()) * 1_000_000 + value.microsecond
    if isinstance(value, datetime.date):
        return int(datetime.datetime(value.year, value.month, value.day, tzinfo=datetime.timezone.utc).timestamp()) * 1_000_000
    if isinstance(value, (bytes, bytearray)):
        return bytes(value).decode("utf-8", "replace")
    return value


def _close(a, b, rel: float) -> bool:
    if a is None or b is None or (isinstance(a, float) and math.isnan(a)) or (isinstance(b, float) and math.isnan(b)):
        none_a = a is None or (isinstance(a, float) and math.isnan(a))
        none_b = b is None or (isinstance(b, float) and math.isnan(b))
        return none_a and none_b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        if a == b:
            return True
        return abs(a - b) <= rel * max(abs(a), abs(b), 1e-300) or abs(a - b) <= 1e-12
    return a == b


def _sort_key(row):
    exact, approx = [], []
    for v in row:
        if v is None or (isinstance(v, float) and math.isnan(v)):
            exact.append((0, ""))
        elif isinstance(v, float):
            approx.append(float(f"{v:.6g}"))
        elif isinstance(v, (int, bool)):
            exact.append((1, v))
        else:
            exact.append((2, str(v)))
    return exact + [(3, x) for x in approx]


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Equal as multisets of rows, with a relative tolerance on numbers."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a_rows = sorted((tuple(r) for r in _normalise(actual).itertuples(index=False)), key=_sort_key)
    e_rows = sorted((tuple(r) for r in _normalise(expected).itertuples(index=False)), key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a_rows, e_rows)):
        if not all(_close(x, y, rel) for x, y in zip(ra, re_)):
            raise AssertionError(f"row {i} differs:\n spark {ra}\n   ref {re_}")


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()
