"""Comparing a Spark result with the same result stated in DuckDB SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import datetime as dt

TABLES = [
    "rides",
    "ride_csv_lines",
    "ride_text_messages",
    "ride_typed_messages",
]


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of a DuckDB statement over the folder's tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except (TypeError, ValueError):
            return str(v)
    if hasattr(v, "item") and not hasattr(v, "__len__"):
        return _norm(v.item())
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def _from_spark(v):
    # Spark returns timestamps as naive datetimes in the local time zone of
    # the Python process; make them aware so they normalise to UTC.
    if isinstance(v, dt.datetime) and v.tzinfo is None:
        return v.astimezone(dt.timezone.utc)
    if isinstance(v, list):
        return [_from_spark(x) for x in v]
    return v


def spark_rows(sdf) -> list[tuple]:
    return sorted((tuple(_norm(_from_spark(x)) for x in r) for r in sdf.collect()), key=repr)


def assert_same(sdf, folder: str, sql: str) -> None:
    names, records = duckdb_result(folder, sql)
    expected = rows(records)
    got = spark_rows(sdf)
    assert list(sdf.columns) == names, (list(sdf.columns), names)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
