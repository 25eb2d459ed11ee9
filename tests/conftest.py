from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from galewatch.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables

# Use a time zone with a large UTC offset and daylight saving time, since neither should affect results.
TIME_ZONE = "America/St_Johns"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.stage.maxConsecutiveAttempts": "200",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": TIME_ZONE,
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("galewatch-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the sample dataset, which has a few tens of thousands of rows per input table."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data folder sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        str(tmp_path_factory.mktemp("awkward")), generate_edge_case_tables(), files=3
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture(scope="session")
def in_parallel(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Submit ``check(session, *args)`` to a thread pool, since small jobs are dominated by query planning."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield lambda check, *args: pool.submit(check, spark.newSession(), *args)
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def cases(request: pytest.FixtureRequest) -> Callable[[Callable], list[dict]]:
    """Return a function that lists the parameters of a parametrized test's cases selected for this run."""
    selected_items = request.session.items
    return lambda test_func: [
        item.callspec.params
        for item in selected_items
        if getattr(item, "function", None) is test_func
    ]
