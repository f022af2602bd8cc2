"""Shared fixtures: one local Spark session and DuckDB views over the raw tables.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table folders is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

RAW_TABLES = ["instruments", "market_csv", "trade_messages", "signal_log", "forecast_log", "experience_log"]


def data_root(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from tradewind.session import build_session
    session = build_session("local[4]", shuffle_partitions=8, app_name="tradewind-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tradewind-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"create view {name} as select * from read_parquet('{os.path.join(root, name)}.parquet')")
    yield con
    con.close()


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        if math.isinf(value):
            return value
        return round(value, digits) + 0.0
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item(), digits)
        except (AttributeError, ValueError):
            pass
    return value


def normalized_rows(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), str(v)) for v in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str, columns):
    cols = ", ".join(f'"{c}"' for c in columns)
    return con.execute(f"select {cols} from ({sql}) q").fetchall()


def assert_same(df, con, sql: str, digits: int = 6):
    """Assert a DataFrame equals a SQL result as a multiset (doubles rounded)."""
    got = normalized_rows(spark_rows(df), digits)
    want = normalized_rows(duck_rows(con, sql, df.columns), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
