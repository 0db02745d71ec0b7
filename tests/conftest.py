"""Shared fixtures: one local Spark session and DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from eventscope.session import build_session
from eventscope.sources.tables import STUDY_TABLES


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    shared = tmp_path_factory.mktemp("shared")
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(shared),
        "spark.driver.memory": "4g",
    })
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in STUDY_TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                        f"read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic) and not isinstance(v, np.datetime64):
        return _norm(v.item())
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return 0.0 if v == 0 else float(v)
    if isinstance(v, pd.Timestamp):
        if v == v.normalize():
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, np.datetime64):
        return _norm(pd.Timestamp(v))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_norm(x) for x in (v.tolist() if hasattr(v, "tolist")
                                        else v))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(x):
    if isinstance(x, float):
        return (x is None, f"{x:.4f}")
    return (x is None, str(x))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple(_key(x) for x in r))


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= 1e-6 * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def assert_same(sdf, expected: pd.DataFrame, columns=None):
    got = sdf.toPandas()
    cols = columns or list(got.columns)
    assert list(got.columns) == list(expected.columns), (
        list(got.columns), list(expected.columns))
    a, b = rows_of(got[cols]), rows_of(expected[cols])
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert _close(x, y), (x, y)
