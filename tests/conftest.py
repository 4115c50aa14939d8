"""Shared fixtures for the Spark session and landing folders."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest

from firmlake.operators import joins
from firmlake.session import build_session
from firmlake.sources.landing import TABLE_SCHEMAS
from tests import odd_rows
from tests.brute_force import Register

# Thousands of tiny jobs run fastest with only the C1 JIT compiler and a small young generation.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="made-7,sf0.01",
        help="landing folders to compare on: names below TEST_DATA_DIR, or made-SEED for rows that the tests build",
    )


def pytest_generate_tests(metafunc):
    if "folder" in metafunc.fixturenames:
        metafunc.parametrize(
            "folder",
            metafunc.config.getoption("--tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone far from UTC, since results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.files.minPartitionNum": "2",
        "spark.buffer.pageSize": "2m",
        "spark.sql.parquet.columnarReaderBatchSize": "1024",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JAVA_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_tasks(configure):
    """Force multiple partitions and shuffle joins so that small inputs execute like large ones."""
    configure(
        {
            "spark.sql.files.minPartitionNum": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def salted_joins(monkeypatch):
    """Force salted joins by disabling lookup broadcasts and treating keys with just a few rows as skewed."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "PART_ROWS", 5)


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("odd")
    odd_rows.build(landing_dir)
    return str(landing_dir)


@pytest.fixture(scope="session")
def odd_register(odd_folder):
    return Register(odd_folder)


@pytest.fixture(scope="session")
def folder(request, tmp_path_factory):
    if not request.param.startswith("made-"):
        return str(request.getfixturevalue("data_dir") / request.param)
    landing_dir = tmp_path_factory.mktemp("made")
    odd_rows.build(landing_dir, seed=int(request.param.removeprefix("made-")))
    return str(landing_dir)


@pytest.fixture(scope="session")
def register(folder):
    return Register(folder)


def connect_duckdb(folder):
    """Open an in-process DuckDB connection with a view for each landing table."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(folder, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


@pytest.fixture(scope="session")
def duck(folder):
    with connect_duckdb(folder) as connection:
        yield connection


@pytest.fixture(scope="session")
def odd_duck(odd_folder):
    with connect_duckdb(odd_folder) as connection:
        yield connection
