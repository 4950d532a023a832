"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from lakesift.plans.registry import QUERIES
from lakesift.session import build_session, overridden
from lakesift.workspace import materialize
from tests import odd_tables
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to take the sample tables from",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(request, tables_root):
    return os.path.join(tables_root, request.config.getoption("--scale", "sf0.01"))


@pytest.fixture(scope="session")
def large_dir(tables_root):
    return os.path.join(tables_root, "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def started_queries(spark, request):
    """Submit the queries a module's tests need to a thread pool, since each uses only one core on small data."""

    def run_query(name, folder):
        return materialize(QUERIES[name](spark.newSession(), folder))

    module_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    cases = [
        test.callspec.params for test in module_tests if "result" in test.fixturenames
    ]
    dirs = {
        case["folder"]: request.getfixturevalue(f"{case['folder']}_dir")
        for case in cases
    }
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], dirs[case["folder"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(started_queries, name, folder):
    """Return the result of query ``name`` on the ``sample``, ``odd`` (edge-case) or ``empty`` tables."""
    return started_queries[name, folder].result()


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that every lookup uses its large-table code path."""
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
