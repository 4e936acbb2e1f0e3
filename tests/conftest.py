"""Shared fixtures: a local Spark session and generated test datasets."""

import pytest

from linemill.settings import build_session, overridden
from tests import awkward
from tests.support import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.default.parallelism": "4",
            "spark.driver.memory": "6g",
            # Test queries are too short to benefit from the optimizing JIT compiler, and Hadoop's
            # local file system spawns a process for every file it creates.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m "
                "-Xms3g -XX:MetaspaceSize=512m -Djdk.lang.Process.launchMechanism=vfork"
            ),
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force the large-scale code paths on small test tables."""
    with overridden(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Write a small edge-case dataset in which hot keys account for a third of the rows."""
    return awkward.write_data_folder(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write a dataset in which every table is empty."""
    return awkward.write_data_folder(tmp_path_factory.mktemp("empty"), {})
