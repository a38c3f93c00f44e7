"""Shared fixtures: one local session for the run, the test-data folders, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import Row, SparkSession

TABLES = ("dump_recordings", "upload_files", "arrival_messages", "silver_works", "catalog_works", "seen_keys")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cadenza-test-checkpoint-"))
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def canon(value):
    """A hashable, comparable form of a result value from Spark or DuckDB."""
    if isinstance(value, Row):
        return tuple(canon(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((canon(k), canon(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def rows_of_spark(df) -> Counter:
    return Counter(canon(tuple(r)) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(canon(tuple(r)) for r in con.execute(sql).fetchall())


def assert_same_rows(spark_rows: Counter, duck_rows: Counter) -> None:
    only_spark = spark_rows - duck_rows
    only_duck = duck_rows - spark_rows
    assert not only_spark and not only_duck, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_duck.values())} only in DuckDB, e.g. {list(only_duck)[:3]}"
    )
