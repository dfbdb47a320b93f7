"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tests.comparison import connect
from tripmesh.plans.lake import TripLake
from tripmesh.session import build_session
from tripmesh.sources.paths import StoragePath


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("tripmesh tests", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(small_data, tmp_path_factory):
    """The small dataset plus synthetic edge-case rows, skewed so that a third of the trips duplicate a single trip."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(small_data), data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_database(awkward_data):
    with connect(awkward_data) as connection:
        yield connection


@pytest.fixture(scope="module")
def running_queries(request, spark, awkward_data):
    """Submit the module's selected queries to a thread pool, since a single query leaves most cores idle."""
    tests = (
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    )
    queries = [test.callspec.params["query"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(query, spark, awkward_data) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(query, running_queries):
    """Return the result of the test's ``query`` parameter on the edge-case tables."""
    return running_queries[query].result()


@pytest.fixture
def lake(spark, tmp_path):
    return TripLake(spark, tmp_path / "silver", tmp_path / "gold")


@pytest.fixture
def set_conf(spark):
    """Override a Spark config value for the duration of the test."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def fail_rename(monkeypatch):
    """Simulate a job crash by failing the next rename that matches ``predicate(source, target)``."""
    original_rename = StoragePath._rename

    def inject_failure(predicate):
        def fail_once(source, target):
            if predicate(str(source), str(target)):
                monkeypatch.setattr(StoragePath, "_rename", original_rename)
                raise ConnectionError("fault planned by the test")
            original_rename(source, target)

        monkeypatch.setattr(StoragePath, "_rename", fail_once)

    return inject_failure
