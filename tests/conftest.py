"""Shared fixtures: one local Spark session, DuckDB views over the same Parquet exports."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from bazaarlytics.sources.schemas import TABLE_NAMES


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("bazaarlytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
    )
    session = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="bazaarlytics-test-")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    out = tempfile.mkdtemp(prefix="bazaarlytics-out-")
    session.conf.set("bazaarlytics.output.dir", out)
    yield session


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
