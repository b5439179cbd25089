"""Shared fixtures: one local Spark session, the test data folders and a bag comparison."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

LANDING_TABLES = ("customer_landing", "accelerometer_landing", "step_trainer_landing", "landing_files")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sensorlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-ckpt-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the landing tables of a data folder as views."""
    con = duckdb.connect()
    for t in LANDING_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v, digits: int = 6):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.{digits}g}")
    if isinstance(v, bool):
        return (3, str(v))
    if isinstance(v, int):
        return (4, str(v))
    return (5, str(v))


def as_bag(rows) -> list:
    """Rows sorted by a coarse canonical key, values kept for a close comparison."""
    return sorted(((tuple(_canon(v) for v in r), tuple(r)) for r in rows), key=lambda pair: pair[0])


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(x, float) or isinstance(y, float):
        return x is not None and y is not None and math.isclose(float(x), float(y), rel_tol=1e-9)
    return x == y


def assert_same_bag(spark_rows, other_rows):
    a = as_bag([tuple(r) for r in spark_rows])
    b = as_bag([tuple(r) for r in other_rows])
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for (_, x), (_, y) in zip(a, b):
        assert len(x) == len(y) and all(_close(u, v) for u, v in zip(x, y)), f"first difference: {x} vs {y}"


def assert_matches_sql(df, data_dir: str, sql: str):
    """The Spark result equals the DuckDB result of ``sql`` as a bag, column names included."""
    con = duck(data_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert df.columns == names, f"columns differ: {df.columns} vs {names}"
    assert_same_bag(df.collect(), expected)
