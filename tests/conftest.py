"""Fixtures shared by all tests."""

import os
from collections import defaultdict
from pathlib import Path

import pytest

from tests.comparing import load_tables
from yieldloom.session import build_session
from yieldloom.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    """Create a session with task retries and a non-UTC time zone, which must not affect results."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the medium-sized sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def database(data_dir):
    """Load the sample tables into DuckDB."""
    return load_tables(data_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so small shuffles span multiple tasks, as large ones do."""
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def writes(monkeypatch):
    """Capture the DataFrames written by any store during a test, keyed by table name."""
    dfs_by_table = defaultdict(list)
    original_write = Store._write

    def record_write(store, entry, df, partition_by):
        dfs_by_table[entry.partition("/")[0]].append(df)
        original_write(store, entry, df, partition_by)

    monkeypatch.setattr(Store, "_write", record_write)
    return dfs_by_table
