import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.shop_data import make_empty_shop, make_adversarial_shop


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Query planning dominates test time, so the JVM is fastest with only the C1 JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a zone with DST and a half-hour offset to check that no result depends on the session time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(test_data) -> Path:
    """A small shop dataset with a typical workload."""
    return test_data / "sf0.001"


@pytest.fixture(scope="session")
def unruly(tmp_path_factory) -> Path:
    """A tiny adversarial shop dataset in which every kind of data quality issue is common."""
    return make_adversarial_shop().write(tmp_path_factory.mktemp("unruly"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return make_empty_shop().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def outcomes() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Run a check with each test case's parameters. Small Spark jobs leave cores idle, so cases run concurrently.

    The first case of a parametrised test runs all selected cases, and each case then reports its own result.
    """

    def run_cases(check) -> None:
        if request.node not in outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(max_workers=4) as pool:
                outcomes.update(
                    {case: pool.submit(check, **case.callspec.params) for case in cases}
                )
        outcomes[request.node].result()

    return run_cases
