"""Shared fixtures for the Spark session and the test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from tests.odd_tables import generate_edge_case_tables
from tests.support import CollectedRows, write_tables
from tillroll.session import build_session

# Use few examples: each is a list of many values and triggers a Spark job.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry a failed task once, to mimic task retries on a cluster.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The jobs are too short to benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def result(request, running_queries, query, data_dir) -> CollectedRows:
    """Return the collected result of running the test's ``query`` on its ``data_dir``."""
    return running_queries[request.node].result()


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run a module's queries concurrently, since one small query leaves most cores idle."""

    def run_query(query, data_dir: str) -> CollectedRows:
        return CollectedRows(query(spark.newSession(), data_dir))

    tests = [
        (test, test.callspec.params)
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        test: pool.submit(
            run_query, params["query"], request.getfixturevalue(params["data_dir"])
        )
        for test, params in tests
    }
    pool.shutdown(cancel_futures=True)
