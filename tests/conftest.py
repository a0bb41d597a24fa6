import os
import tempfile

import pytest

from aircast.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aircast-tests-", dir="/tmp")
    session = build_session(
        master="local[8]",
        app_name="aircast-tests",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
            "spark.sql.warehouse.dir": f"{scratch}/warehouse",
            "spark.driver.memory": "8g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    """Small copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")
