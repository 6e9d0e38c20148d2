from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderwatch.cli import QUERIES
from orderwatch.session import start_session
from orderwatch.storage.store import Store
from tests import worked
from tests.builders import to_dicts, write_tables
from tests.messy import generate_messy_tables


def pytest_collection_modifyitems(items):
    """Run tests that use ``result`` last, so their queries execute in the background while other tests run."""
    items.sort(key=lambda item: "result" in item.fixturenames)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.buffer.pageSize": "2m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms1g -Xmn512m",
    }
    session = start_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def get_sample_dir(size: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], size)


@pytest.fixture(scope="session")
def sample_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def three_weeks_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("three_weeks"), **worked.three_weeks())


@pytest.fixture(scope="session")
def one_export_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("one_export"), **worked.one_export())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", autouse=True)
def query_results(spark, request):
    """Run the selected tests' built-in queries concurrently, since each is too small to use all cores."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "result" in item.fixturenames
    ]
    unique_cases = dict.fromkeys(
        (case["query"], request.getfixturevalue(case["data"])) for case in cases
    )
    isolated_session = spark.newSession()

    def run_query(query, data_dir):
        return to_dicts(QUERIES[query](isolated_session, data_dir))

    pool = ThreadPoolExecutor(max_workers=3)
    yield {case: pool.submit(run_query, *case) for case in unique_cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def data_dir(data, request):
    return request.getfixturevalue(data)


@pytest.fixture
def result(query_results, query, data_dir):
    """Return the rows of the query selected with ``parametrize_query``."""
    return query_results[query, data_dir].result()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
