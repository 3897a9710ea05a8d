"""Shared fixtures: one local Spark session, the test table folders, and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from triplake.session import local_session

TABLES = (
    "yellow_trips",
    "yellow_trips_legacy",
    "taxi_zones",
    "ingest_attempts",
    "file_footers",
    "run_requests",
)


def data_dir(scale: str) -> str:
    """Folder of the landed tables at a scale ('sf0.01', 'odd', ...), under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session("triplake-tests", cores=4, shuffle_partitions=8)
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every landed table of ``root`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer, float, np.floating, decimal.Decimal)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if v is pd.NaT:
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _rows_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def _rows_duck(con, sql: str, columns: list[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in data]


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, con, sql: str, columns: list[str] | None = None) -> None:
    """The Spark result and the SQL result hold the same multiset of rows (floats within 1e-9)."""
    columns = columns or spark_df.columns
    left = sorted(_rows_spark(spark_df.select(*columns)), key=_sort_key)
    right = sorted(_rows_duck(con, sql, columns), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        if not _close(a, b):
            diff = [(c, x, y) for c, x, y in zip(columns, a, b) if not _close(x, y)]
            raise AssertionError(f"row {i} differs: {diff}\nspark={a}\nsql={b}")


def multiset(df) -> list[tuple]:
    """The rows of ``df`` as a sorted list (NULLs sort last), for order-free comparison."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))
