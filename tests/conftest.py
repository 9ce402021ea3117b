"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from starloom.session import build_session
from starloom.storage.locations import Location
from tests.odd_data import make_edge_case_tables
from tests.support import Interrupted, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "30",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark):
    """Return a session with automatic broadcast joins disabled, so joins use the same plans as at cluster scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture(params=["spark", "large"])
def session(request):
    """Parametrize a test over the ``spark`` and ``large`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), make_edge_case_tables())


@pytest.fixture(scope="session")
def interrupt():
    """Inject a failure: ``interrupt(directory)`` raises ``Interrupted`` right after the next publish under it."""
    pending_dirs = set()
    original_publish = Location.publish_as

    def publish_then_fail(staged, target):
        original_publish(staged, target)
        for directory in list(pending_dirs):
            if f"{directory}/" in target.path:
                pending_dirs.discard(directory)
                raise Interrupted(target.path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish_as", publish_then_fail)
        yield pending_dirs.add
