import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from siteledger.session import INLINE_LIST_LIMIT_KEY, ROWS_PER_TASK_KEY, build_session
from siteledger.sources.tables import SCHEMAS
from tests.support.frames import create_df, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session._jvm.System.setProperty(
        "derby.stream.error.file", str(temp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample data at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples, given a source table name or an explicit schema."""
    return lambda schema, rows: create_df(spark, SCHEMAS.get(schema, schema), rows)


@pytest.fixture(scope="module")
def start_once():
    """Submit a task to a thread pool at most once per key. Small jobs run serially would leave most cores idle."""
    executor, futures = ThreadPoolExecutor(5), {}

    def submit(key, func, *args):
        if key not in futures:
            futures[key] = executor.submit(func, *args)
        return futures[key]

    yield submit
    executor.shutdown(cancel_futures=True)


@pytest.fixture
def alongside(request, start_once):
    """Run ``func(name)`` concurrently for all selected cases of a parametrized test and return this case's result."""

    def get_result(func):
        cases = [
            case for case in request.session.items if case.function is request.function
        ]
        return {
            case: start_once(case, func, case.callspec.params["name"]) for case in cases
        }[request.node].result()

    return get_result


@pytest.fixture(params=["whole keys", "split keys"])
def either_key_size(request, spark):
    """Run a test twice: with defaults, and with a rows-per-task limit so low that ordinary keys count as skewed."""
    with settings(
        spark, {ROWS_PER_TASK_KEY: "2"} if request.param == "split keys" else {}
    ):
        yield


@pytest.fixture(params=["inlined lists", "joined lists"])
def either_list_size(request, spark):
    """Run a test twice: with defaults, and with every list joined instead of inlined into the query plan."""
    with settings(
        spark, {INLINE_LIST_LIMIT_KEY: "0"} if request.param == "joined lists" else {}
    ):
        yield
