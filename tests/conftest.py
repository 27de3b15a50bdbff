"""Shared fixtures: one local Spark session, DuckDB views over the test tables,
and a comparison of a Spark result with a DuckDB query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os
import time

import pytest

from gamelens.session import build_session
from gamelens.sources import ALL_TABLES

# Python renders collected timestamps in the process time zone; compare in UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR") or None


def scale_dir(scale: str) -> str:
    root = data_root()
    if root is None:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="gamelens-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    """The folder of the sf0.01 tables, the scale the oracle comparisons run at."""
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir():
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return scale_dir("odd")


def duck_for(folder: str):
    import duckdb
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    for name in ALL_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        conn.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return conn


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", round(value, 6))
    if isinstance(value, bool):
        return ("num", int(value))
    if isinstance(value, int):
        return ("num", value)
    if isinstance(value, (list, tuple)):
        return ("list", tuple(_norm(v) for v in value))
    if value is None:
        return ("null",)
    return ("str", str(value))


def _close(a, b) -> bool:
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_rows_equal(left_rows, right_rows, columns=None):
    left = sorted((tuple(_norm(v) for v in row) for row in left_rows), key=repr)
    right = sorted((tuple(_norm(v) for v in row) for row in right_rows), key=repr)
    assert len(left) == len(right), f"row counts differ: {len(left)} vs {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b)
        for j, (x, y) in enumerate(zip(a, b)):
            name = columns[j] if columns else j
            assert _close(x, y), f"row {i} column {name}: {x} != {y}\n{a}\n{b}"


def assert_matches_sql(df, conn, sql: str):
    """The Spark result and the SQL result hold the same rows, in the same columns."""
    relation = conn.sql(sql)
    assert df.columns == list(relation.columns), f"{df.columns} != {relation.columns}"
    assert_rows_equal([tuple(r) for r in df.collect()], relation.fetchall(), df.columns)
