import os
from pathlib import Path

import pytest

from homemarket.session import get_session
from tests.awkward import write_edge_case_warehouse
from tests.support import (
    LARGE_INPUT_CONF,
    NO_BROADCAST_CONF,
    configured,
    write_warehouse,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a small local SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[6]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def without_broadcasts(spark):
    with configured(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="session")
def sample_warehouse() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory) -> str:
    return write_edge_case_warehouse(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_warehouse(tmp_path_factory) -> str:
    return write_warehouse(tmp_path_factory.mktemp("empty"))
