import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tickloom.primitives.cuts import SEGMENT_ROWS_SETTING
from tickloom.primitives.joins import BROADCAST_ROWS_SETTING
from tickloom.primitives.skew import SALT_ROWS_SETTING
from tickloom.sources.layers import Lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a non-UTC time zone to catch zone-dependent results. Failed tasks are retried once."""
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = (
        SparkSession.builder.master("local[*,2]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture
def tiny_segments(spark):
    """Reduce the segment size to a few rows so that small inputs exercise the hot-key code path."""
    spark.conf.set(SEGMENT_ROWS_SETTING, "3")
    yield
    spark.conf.unset(SEGMENT_ROWS_SETTING)


@pytest.fixture
def no_broadcasts(spark) -> SparkSession:
    """Create a session with broadcast joins disabled and a low salting threshold to exercise large-input code paths."""
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "-1")
    session.conf.set(SALT_ROWS_SETTING, "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
