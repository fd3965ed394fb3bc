"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from reelreach.jobs import JOBS
from reelreach.session import build_session, submit
from tests import shops

pytest.register_assert_rewrite("tests.comparing", "tests.open_results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # A time zone with daylight saving time exposes jobs that treat naive timestamps as timezone-aware.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("reelreach-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Return the path to a dataset of about 6,000 rentals."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_shop() -> str:
    """Return the path to a dataset of about 60,000 rentals, enough to evaluate model quality."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def corner_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("corner"), **shops.CORNER_CASE_TABLES
    )


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_shop(
        tmp_path_factory.mktemp("messy"), **shops.make_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shops.write_shop(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def job_results(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit a job for each of the module's selected ``name, shop`` cases and yield the futures.

    Spark scheduling overhead dominates on tables this small, so several jobs run concurrently.
    """
    cases = [
        (item.callspec.params["name"], item.callspec.params["shop"])
        for item in request.session.items
        if item.module is request.module and "job_results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, shop): submit(
            pool, spark, JOBS[name], spark, request.getfixturevalue(shop)
        )
        for name, shop in cases
    }
    pool.shutdown(cancel_futures=True)
