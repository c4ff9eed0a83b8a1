"""Fixtures for a shared Spark session and sample, edge-case, constant and empty datasets."""

import os
from pathlib import Path

import pytest

from tests.made_up import (
    write_constant_tables,
    write_empty_tables,
    write_edge_case_tables,
)
from tests.support import QueryResultCache
from tilth.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # Use a time zone with daylight saving to catch steps that shift wall-clock timestamps.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tilth-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "sample": str(data_root / "sf0.001"),
        "larger": str(data_root / "sf0.01"),
        "largest": str(data_root / "sf0.1"),
        "odd": write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "constant": write_constant_tables(tmp_path_factory.mktemp("constant")),
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Cache query results by dataset, running the module's parametrized queries concurrently."""
    with QueryResultCache(spark, folders) as cache:
        for item in request.session.items:
            params = getattr(getattr(item, "callspec", None), "params", {})
            if item.module is request.module and {"query", "data"} <= params.keys():
                cache.request(params["query"], params["data"])
        yield cache


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(values: dict[str, str]) -> None:
        for name, value in values.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    set_conf(dict(original_conf))
