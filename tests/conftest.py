"""Shared Spark session and source data fixtures."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starmill.session import create_local_session
from tests.catalogue import build_edge_case_tables
from tests.rows import write_source

pytest.register_assert_rewrite("tests.compare")

_SETTINGS = {
    # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.driver.memory": "4g",
    # Use only the JVM's fast C1 compiler, which suits a suite of many short tests.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    catalog_conf = {"spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog"))}
    session = create_local_session(4, _SETTINGS | catalog_conf)
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def without_broadcasts(set_conf: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins so that every table is treated as large."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def small_source() -> str:
    return _sample_source("sf0.001")


@pytest.fixture(scope="session")
def medium_source() -> str:
    return _sample_source("sf0.01")


@pytest.fixture(scope="session")
def large_source() -> str:
    return _sample_source("sf0.1")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("odd"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


def _sample_source(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))
