"""Shared fixtures for the local Spark session and sample data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from airgauge.session import build_session

MAX_CONCURRENT_JOBS = 4

TEST_SETTINGS = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder with the sample tables.")
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(scope="session")
def _started() -> Iterator[tuple[ThreadPoolExecutor, dict]]:
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def ahead(request, spark, _started) -> Callable:
    """In a test parametrized by ``name``, ``ahead(job)`` returns ``job(name)``.

    The first call submits the jobs for all of the test's cases to a thread pool. A job on small
    tables leaves most cores idle, so this makes such tests several times faster.
    """
    pool, futures = _started

    def get_result(job: Callable):
        for item in request.session.items:
            if item.function is request.function and item not in futures:
                futures[item] = pool.submit(job, item.callspec.params["name"])
        return futures[request.node].result()

    return get_result
