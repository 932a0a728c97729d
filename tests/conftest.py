import os
from pathlib import Path

import pytest

from tests import shop
from tillhouse import Sources, Warehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # The tests run thousands of tiny queries, which the optimizing JIT compiler only slows down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time, since results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return a function that maps a scale factor to its sample data directory, e.g. ``data_dir("0.01")``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale_factor: str(
        Path(os.environ["TEST_DATA_DIR"], f"sf{scale_factor}")
    )


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return shop.write(tmp_path_factory.mktemp("messy"), **shop.messy())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return shop.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def sources_of(spark, tmp_path_factory):
    """Return a factory that builds ``Sources`` from the given rows per table. Omitted tables are empty."""
    return lambda **tables: Sources(
        spark, shop.write(tmp_path_factory.mktemp("sources"), **tables)
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override Spark session configuration for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
