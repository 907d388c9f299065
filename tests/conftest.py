"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from reelrank.session import build_session
from tests import awkward_tables

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    # The remaining settings reduce per-query overhead, as the tests run thousands of tiny queries.
    "spark.buffer.pageSize": "1m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
}


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default="sf0.01",
        help="comma-separated folders under TEST_DATA_DIR, 'awkward' or 'empty', to run jobs on",
    )
    parser.addoption(
        "--spark-conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--data-sets").split(",")
        if (
            metafunc.definition.get_closest_marker("also_awkward")
            and "awkward" not in dataset_names
        ):
            dataset_names.append("awkward")
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    overrides = dict(
        setting.split("=", 1) for setting in pytestconfig.getoption("--spark-conf")
    )
    session = build_session("reelrank tests", TEST_SETTINGS | overrides)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return the path to a small dataset in which nearly every row is an edge case."""
    return awkward_tables.write(
        tmp_path_factory.mktemp("awkward"), awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return the path to a dataset in which every input table is empty."""
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    """Return the path to each dataset selected with ``--data-sets``."""
    if request.param in ("awkward", "empty"):
        return request.getfixturevalue(f"{request.param}_dir")
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the test datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="module")
def start_once():
    """Yield a function that submits a call to a thread pool once per key and returns its future.

    A job on tiny tables leaves most cores idle, so running jobs concurrently is much faster.
    """
    futures = {}

    def submit_once(key, func, *args):
        if key not in futures:
            futures[key] = pool.submit(func, *args)
        return futures[key]

    pool = ThreadPoolExecutor(5)
    yield submit_once
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def for_this_name(request, start_once):
    """Run ``check(name)`` concurrently for the test's selected names and wait for this case."""

    def get_params_without_name(item) -> dict:
        return item.callspec.params | {"name": None}

    def run_check(check):
        for item in (
            item for item in request.session.items if item.function is request.function
        ):
            if get_params_without_name(item) == get_params_without_name(request.node):
                start_once(item.nodeid, check, item.callspec.params["name"])
        start_once(request.node.nodeid, check).result()

    return run_check
