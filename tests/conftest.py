"""Shared fixtures: one local Spark session and the folder of the test tables."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("bar_fetches", "index_tickers", "index_meta", "index_dim", "raw_files")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB over the input tables of ``root``, each as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if v != v else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:19]
    return v


def same_rows(got, want, rel: float = 1e-9) -> bool:
    """Equal as multisets, doubles within a relative tolerance."""
    a = sorted((tuple(norm(x) for x in r) for r in got), key=repr)
    b = sorted((tuple(norm(x) for x in r) for r in want), key=repr)
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for p, q in zip(x, y):
            if isinstance(p, float) and isinstance(q, float):
                if abs(p - q) > rel * max(1.0, abs(p), abs(q)):
                    return False
            elif p != q:
                return False
    return True
