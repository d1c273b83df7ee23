"""Shared fixtures: one local Spark session, the sample tables, and DuckDB over the same tables."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tillroll.session import build_session

TABLES = ["invoice_lines", "export_lines", "sheet_cells", "wh_product", "wh_customer", "wh_sales"]


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1, named by TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding the sample tables")
    return root


def sample(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, app_name="tillroll-tests")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-test-checkpoint-"))
    yield session
    session.stop()


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(actual: list, expected: list) -> bool:
    """Order-insensitive row comparison; doubles may differ in the last bits only."""
    a = sorted((tuple(_norm(x) for x in r) for r in actual), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    if len(a) != len(b):
        return False
    if a == b:
        return True
    return all(_close(x, y) for x, y in zip(a, b))
