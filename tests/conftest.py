"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from tillroll.session import build_session

TABLES = ["invoice_lines", "feed_text", "feed_files", "segment_centroids"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tillroll-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tillroll-tests-", dir="/tmp"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    return ("v", v)


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, float) else (False, "float", round(x, 6)) for x in row)


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_: float = 1e-6) -> str | None:
    """None when the two row lists are equal as multisets (floats within tolerance)."""
    if len(actual) != len(expected):
        return f"row counts differ: {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        for x, y in zip(ra, re_):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{ra} != {re_}"
                elif not (math.isclose(x, y, rel_tol=rel, abs_tol=abs_) or (math.isnan(x) and math.isnan(y))):
                    return f"{ra} != {re_}"
            elif x != y:
                return f"{ra} != {re_}"
    return None
