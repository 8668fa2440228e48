"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hubtally.jobs import JOBS
from hubtally.operators.skew import HOT_KEY_ROWS_CONF
from hubtally.session import build_session
from tests.rough_tables import write_corrupted_tables
from tests.support import collect_sorted_rows, source


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session with a low hot-key threshold and a time zone that is far from the market's and observes DST."""
    session = build_session(
        "local[8]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            HOT_KEY_ROWS_CONF: "50",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark: SparkSession) -> Iterator:
    """Yield a function that overrides the Spark configuration for one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def rough_tables(medium_tables: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("rough")
    write_corrupted_tables(medium_tables, output_dir)
    return str(output_dir)


@pytest.fixture
def job(spark: SparkSession) -> Callable[..., list[tuple]]:
    """Return a function that runs a named job on inline tables and collects sorted rows of all or selected columns."""
    return lambda name, *columns, **tables: collect_sorted_rows(
        JOBS[name](spark, source(spark, **tables)), *columns
    )
