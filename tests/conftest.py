"""Shared fixtures: one local Spark session, the test-data folder, DuckDB views."""

from __future__ import annotations

import datetime
import math
import os
import sys
import tempfile
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if REPO not in sys.path:
    sys.path.insert(0, REPO)
# Python workers start from the environment, so they must see the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)

EXTRACT_TABLES = [
    "invoice_lines",
    "customer_master",
    "customer_addresses",
    "divisions",
    "sales_regions",
    "dept_assignments",
    "landed_lines",
    "delivery_manifests",
]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("starloom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        scratch = tempfile.mkdtemp(prefix="starloom-ckpt-")
        session.conf.set("spark.checkpoint.dir", scratch)
        session.sparkContext.setCheckpointDir(scratch)
    yield session


@pytest.fixture
def scratch_dir(spark) -> str:
    """A fresh folder under the session's checkpoint storage."""
    root = spark.conf.get("spark.checkpoint.dir")
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix="t-", dir=root)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in EXTRACT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", None if math.isnan(v) else round(v, 6))
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", Decimal(v).normalize())
    if isinstance(v, datetime.datetime):
        return ("t", v.isoformat())
    if isinstance(v, datetime.date):
        return ("t", v.isoformat())
    return ("s", v)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x[1] is None, str(x)) for x in r))


def assert_same_rows(spark_rows, duck_rows):
    a, b = normalized(spark_rows), normalized(duck_rows)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference: spark {x} duckdb {y}"
