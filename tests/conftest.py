from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fleetgauge.session import LOCAL_DISK_SETTINGS, build_session, configured
from tests.awkward_fleet import generate_edge_case_rows
from tests.building import LARGE_DATA_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        **LOCAL_DISK_SETTINGS,
        "spark.master": "local[*]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "2",
        # This zone has a DST transition within the test data, to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Europe/Madrid",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("fleetgauge-tests", settings)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with configured(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def small_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(small_tables: str) -> str:
    """Return the path of the dataset with nulls and duplicate rows, falling back to ``small_tables`` if it is missing."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    return data_dir if os.path.isdir(data_dir) else small_tables


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
