import os

import pytest

from clickloom import DEFAULTS
from clickloom.session import open_session
from tests.support import SmallWarehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.memory": "4g",
    }
    session = open_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def example_tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "This test needs TEST_DATA_DIR, the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return example_tables("sf0.001")


@pytest.fixture(scope="session")
def small_tables() -> str:
    return example_tables("sf0.01")


@pytest.fixture
def warehouse(spark, tmp_path) -> SmallWarehouse:
    return SmallWarehouse(tmp_path / "input")


@pytest.fixture
def settings(tmp_path):
    """Return the default settings with a temporary per-test output directory."""
    return DEFAULTS.changed(output_dir=str(tmp_path / "saved tables"))
