"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from deedflow.session import build_session
from deedflow.settings import (
    ARCHIVE_SPLIT_BYTES,
    MAX_BROADCAST_BYTES,
    MAX_GROUP_VALUES,
    MAX_LOOKUP_KEYS,
    MIN_HOT_ROWS,
)
from deedflow.sources.tables import TABLE_SCHEMAS
from tests.awkward import generate_edge_case_tables
from tests.support import session_settings, write_tables

# Thresholds low enough that a few hundred rows exercise the code paths for large, skewed tables.
FORCE_SPLIT_CONF = {
    MIN_HOT_ROWS.key: 1,
    MAX_GROUP_VALUES.key: 8,
    MAX_BROADCAST_BYTES.key: 0,
    MAX_LOOKUP_KEYS.key: 0,
    ARCHIVE_SPLIT_BYTES.key: 4096,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession that retries a failed task once, to mimic a cluster."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def split_everything(spark):
    with session_settings(spark, FORCE_SPLIT_CONF):
        yield


@pytest.fixture(params=["whole", "split"])
def both_routes(request, spark):
    """Run a test once with the default thresholds and once with splitting forced for every key."""
    with session_settings(spark, FORCE_SPLIT_CONF if request.param == "split" else {}):
        yield


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run queries concurrently for the module's tests that use ``result``. On small tables they are latency-bound."""

    def run_query(query, data_dir, settings):
        session = spark.newSession()
        with session_settings(session, settings):
            return query(session, data_dir).toArrow()

    def submit_query(query, tables, **_):
        settings = FORCE_SPLIT_CONF if tables == "awkward" else {}
        return pool.submit(
            run_query, query, request.getfixturevalue(f"{tables}_dir"), settings
        )

    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    yield {test: submit_query(**test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running_queries, query, tables):
    """Return the output of the test's ``query`` on its ``tables``. Key splitting is forced for ``awkward`` tables."""
    return running_queries[request.node].result()


@pytest.fixture
def data_dir(request, tables):
    """Return the data directory for the test's ``tables``: ``small``, ``medium``, ``awkward`` or ``empty``."""
    return request.getfixturevalue(f"{tables}_dir")
