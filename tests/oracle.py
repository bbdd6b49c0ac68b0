"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd


def duck_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for entry in sorted(os.listdir(tables_dir)):
        if entry.endswith(".parquet"):
            name = entry[:-len(".parquet")]
            path = os.path.join(tables_dir, entry)
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duck_connection(tables_dir)
    try:
        return con.execute(sql).fetch_df()
    finally:
        con.close()


def _norm(v, places: int):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        return round(float(v), places)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, columns: list[str], places: int) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, places) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, places: int = 2,
                     columns: list[str] | None = None) -> None:
    """Multiset equality of rows; numbers are rounded to ``places`` and may differ
    by one unit there (exact decimal maths against floating-point averages)."""
    columns = columns or list(spark_df.columns)
    got = spark_df.select(*columns).toPandas()
    assert list(expected.columns[:len(columns)]) == columns or set(columns) <= set(expected.columns)
    a = sorted(_rows(got, columns, places), key=_key)
    b = sorted(_rows(expected, columns, places), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    tolerance = 1.01 * 10 ** -places

    def same(x, y) -> bool:
        if isinstance(x, float) and isinstance(y, float):
            return abs(x - y) <= tolerance
        return x == y

    bad = [(x, y) for x, y in zip(a, b) if not all(same(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
