from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from caremart.scratch import SCRATCH_SETTING
from caremart.session import build_session
from caremart.sizing import BROADCAST_ROWS, MONTHLY_FROM_BYTES, SINGLE_TASK_ROWS
from caremart.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.support import write_sources

# Thousands of tiny jobs do not benefit from the optimising JIT compiler or a large young generation.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC -Xmn600m"
)
_TASK_ATTEMPTS = 2


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items: list[pytest.Item]) -> None:
    """Reorder tests so spec comparisons start first and their results are collected last."""
    comparison_tests = [item for item in items if "comparisons" in item.fixturenames]
    other_tests = [item for item in items if "comparisons" not in item.fixturenames]
    items[:] = comparison_tests[:1] + other_tests + comparison_tests[1:]


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        "spark.buffer.pageSize": "1m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = build_session(f"local[*,{_TASK_ATTEMPTS}]", settings)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get(SCRATCH_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("scratch")))
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that forces the large-data code paths and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set(SINGLE_TASK_ROWS.setting, "5")
    session.conf.set(BROADCAST_ROWS.setting, "5")
    session.conf.set(MONTHLY_FROM_BYTES.setting, "0")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["plain", "strained"])
def either_session(request, spark, strained) -> SparkSession:
    return spark if request.param == "plain" else strained


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def start_cases(
    request,
) -> Iterator[Callable[[Callable, Callable], dict[tuple, Future]]]:
    """Yield a function that submits `run_case` to a thread pool for each selected case of a test.

    Cases run concurrently because a single case leaves cores idle. The futures are keyed by each
    case's parameter values, ordered by parameter name.
    """
    pool = ThreadPoolExecutor(max_workers=6)

    def submit_cases(test_func: Callable, run_case: Callable) -> dict[tuple, Future]:
        cases = [
            item.callspec.params
            for item in request.session.items
            if item.function is test_func
        ]
        return {
            tuple(map(case.get, sorted(case))): pool.submit(run_case, **case)
            for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture(params=[False, True], ids=["whole", "monthly"])
def either_warehouse(request, spark, tmp_path) -> Warehouse:
    """Return an empty warehouse, parametrized with and without monthly partitioning."""
    return Warehouse(spark, str(tmp_path / "warehouse"), monthly=request.param)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), monthly=False)
