"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import samples
from tests.settings import CLUSTER_LIKE_CONF, session_settings
from trade_lake.catalog import JOBS
from trade_lake.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    conf = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", conf)


def get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_input_tables(
        tmp_path_factory.mktemp("awkward"), **samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return samples.write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run_job(spark: SparkSession, tmp_path: Path) -> Callable[..., DataFrame]:
    """Return a function that writes `lines` and any other `tables` to a temp directory and runs the named job on it."""

    def run(
        name: str, *lines: dict, tables: dict | None = None, **options: str
    ) -> DataFrame:
        data_dir = samples.write_input_tables(
            Path(tempfile.mkdtemp(dir=tmp_path)), lines=lines, **tables or {}
        )
        return JOBS[name](spark, data_dir, **options)

    return run


@pytest.fixture(params=[{}, CLUSTER_LIKE_CONF], ids=["small", "cluster-like"])
def any_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with both the default and cluster-like configs to cover the small- and large-data code paths."""
    with session_settings(spark, request.param):
        yield
