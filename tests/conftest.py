"""Shared fixtures: one local Spark session and the test tables.

The folder holding the test tables (sf0.001, sf0.01, odd, ...) comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[8]")
               .appName("ehr_harmonize_tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ehr-tests-"))
    yield session


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def duck_rows(root: str, sql: str) -> list[tuple]:
    import duckdb
    con = duckdb.connect()
    for f in sorted(os.listdir(root)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{root}/{f}')")
    return rows_of(con.execute(sql).fetchall())


def assert_same_rows(df, expected: list[tuple]):
    got = rows_of(df.collect())
    assert len(got) == len(expected), (len(got), len(expected))
    assert got == expected
