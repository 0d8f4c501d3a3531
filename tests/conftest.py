import os
from pathlib import Path

import pytest

from legwork.runtime import sizing
from legwork.runtime.session import build_session
from legwork.sources.staging import StagingArea
from legwork.sources.warehouse import Warehouse
from tests.support import DuckDbReference


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST transition at midnight on 2024-03-10; results must not depend on the time zone.
            "spark.sql.session.timeZone": "America/Havana",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def plain(data_dir) -> DuckDbReference:
    return DuckDbReference(data_dir)


@pytest.fixture(scope="session")
def tiny_plain(tiny_dir) -> DuckDbReference:
    return DuckDbReference(tiny_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(settings):
    """Lower the size thresholds so that small inputs use the query plans for large, skewed data."""
    settings(
        {
            sizing.SMALL_INPUT_BYTES: 0,
            sizing.MAX_GROUP_ROWS: 20,
            sizing.MAX_BROADCAST_ROWS: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run the test twice: with the default thresholds and with `as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def source(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "source")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def staging_dir(tmp_path) -> Path:
    return tmp_path / "staging area"


@pytest.fixture
def staging(spark, staging_dir) -> StagingArea:
    return StagingArea(spark, staging_dir)
