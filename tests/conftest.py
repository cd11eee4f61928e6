import os
import time
from pathlib import Path

import pytest

from fleetbeat.plans import series
from fleetbeat.session import build_session, temporary_settings
from tests.odd_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark converts timestamps using the process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        "fleetbeat-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return str(write_edge_case_tables(tmp_path_factory.mktemp("odd tables"), seed=1))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return str(write_tables(tmp_path_factory.mktemp("empty")))


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_pieces(monkeypatch):
    """Split series into tiny chunks so that small inputs exercise the chunk boundary logic."""
    monkeypatch.setattr(series, "MIN_PIECE_ROWS", 2)
    monkeypatch.setattr(series, "SAMPLES_PER_PIECE", 2)


@pytest.fixture
def no_auto_broadcast(spark):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
