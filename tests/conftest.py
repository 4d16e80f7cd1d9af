from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from mastwatch.operators.ordered import BLOCK_ROWS_SETTING
from mastwatch.session import build_session
from tests.odd_data import generate_edge_case_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with a half-hour offset and daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder with the sample data")
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def small_blocks(spark):
    """Return a session that splits even small inputs into many blocks, simulating large inputs on a cluster."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "7")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_sets(spark, small_blocks, sample_dir, odd_dir, empty_dir) -> dict:
    """Map each dataset name to its Spark session and data directory."""
    return {
        "sample": (spark, sample_dir),
        "odd": (small_blocks, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def overlapped():
    """Run all selected cases of a parametrized test in a thread pool, since small Spark jobs mostly wait.

    ``overlapped(request, check)`` returns ``check(**parameters)`` for the requesting case.
    """
    futures = {}

    def get_result(request, check):
        if request.node not in futures:
            cases = (
                item
                for item in request.session.items
                if item.function is request.function
            )
            futures.update(
                (case, pool.submit(check, **case.callspec.params)) for case in cases
            )
        return futures[request.node].result()

    pool = ThreadPoolExecutor(6)
    yield get_result
    pool.shutdown(cancel_futures=True)
