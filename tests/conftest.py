from __future__ import annotations

import os
from pathlib import Path

import pytest

from examsieve.session import build_session
from tests.builders import write_dirty_copy
from tests.comparing import connect


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="check the jobs on this folder of TEST_DATA_DIR, as it is"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone with DST, which must not shift any timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Tests run a lot of code on few rows, so the optimising JIT compiler is not worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, data_root, tmp_path_factory) -> str:
    """Return the ``--tables`` directory if set, else a copy of sf0.01 with nulls and duplicates."""
    if name := request.config.getoption("--tables", None):
        return str(data_root / name)
    return write_dirty_copy(data_root / "sf0.01", tmp_path_factory.mktemp("rough"))


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect(data_dir)
