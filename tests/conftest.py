"""Shared pytest fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tests.awkward import write_edge_case_data
from tests.builders import Inbox, archive
from wakeline.catalog import discover_queries
from wakeline.operators.timeline import MIN_SLICE_SETTING
from wakeline.session import build_session
from wakeline.sources.feeds import FEEDS, FLIGHT_EVENTS
from wakeline.storage import SHARED_FOLDER_SETTING, Location

# Tests run many short jobs, which do not benefit from the JVM's optimizing JIT compiler.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "wakeline-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.leafNodeDefaultParallelism": "2",
            SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
            # Non-UTC zone with a DST transition in the sample data; results must not depend on it.
            "spark.sql.session.timeZone": "Europe/Berlin",
            # Split hot keys even in small tables, to exercise the skew handling used at scale.
            MIN_SLICE_SETTING: "20",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds the sample data sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(path)
    return str(path)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("empty")
    for feed in FEEDS:
        archive(path, feed, [])
    return str(path)


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize tests over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def running_queries(request, spark, data_dir):
    """Yield futures for the queries the selected tests need. They are small, so run concurrently."""
    test_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    query_names = dict.fromkeys(
        params["query"] for params in test_params if "query" in params
    )
    slowest_first = sorted(query_names, key=lambda name: "stream" not in name)
    queries = discover_queries()
    with ThreadPoolExecutor(max_workers=8) as pool:
        yield {
            name: pool.submit(_run, queries[name], spark, data_dir)
            for name in slowest_first
        }
        pool.shutdown(cancel_futures=True)


def _run(query, spark, data_dir) -> pa.Table:
    return query(spark, data_dir).toArrow()


@pytest.fixture
def result(running_queries, query) -> pa.Table:
    """Return the result of the query named by the test's ``query`` parameter on ``data_dir``."""
    return running_queries[query].result()


@pytest.fixture
def home(spark, tmp_path) -> Location:
    return Location(spark, tmp_path / "home")


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, FLIGHT_EVENTS, tmp_path / "inbox")
