import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from quotemill.operators.segments import SEGMENT_ROWS_CONF_KEY
from quotemill.session import build_session
from quotemill.streaming.deltas import FAN_IN_CONF_KEY
from tests import odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession with task retries and unusual settings that must not affect results.

    The time zone has an unusual UTC offset, segments are small enough that most groups span
    several, and streaming jobs compact their tables every other batch.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            SEGMENT_ROWS_CONF_KEY: "23",
            FAN_IN_CONF_KEY: "2",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": f"-Xmn512m -Dderby.system.home={base_dir}",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Provide a function that overrides Spark settings until the end of the test."""
    with ExitStack() as stack:

        def override_conf(settings):
            for key, value in settings.items():
                stack.callback(spark.conf.set, key, spark.conf.get(key))
                spark.conf.set(key, value)

        yield override_conf


@pytest.fixture(scope="session")
def tables_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(tables_root):
    return str(tables_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(tables_root):
    return str(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def medium_dir(tables_root):
    return str(tables_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write synthetic tables with ties, nulls, duplicates, hot keys and boundary values."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
