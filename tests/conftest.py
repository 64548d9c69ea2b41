import os

import pytest

from staycast.runtime import SMALL_INPUT_SETTING, session_settings, start_session
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with daylight saving and a half-hour offset to expose any time zone dependence.
    session = start_session(
        "staycast tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.python.unix.domain.socket.enabled": "true",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths: disable small-input handling, auto broadcast joins and partition coalescing."""
    settings = {
        SMALL_INPUT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def tiny_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def odd_dir(tiny_dir, tmp_path_factory):
    return odd_tables.write_table_folders(
        tmp_path_factory.mktemp("odd"), tiny_dir, **odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory):
    return odd_tables.write_table_folders(tmp_path_factory.mktemp("empty"), tiny_dir)


@pytest.fixture
def make_dir(tiny_dir, tmp_path_factory):
    """Return a factory for data folders with the given rows and the sample's saved models. Other tables are empty."""
    return lambda **tables: odd_tables.write_table_folders(
        tmp_path_factory.mktemp("tables"), tiny_dir, **tables
    )


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
