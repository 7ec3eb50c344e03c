import os
import tempfile

import pytest

from tillpoint.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="tillpoint-tests-")
    session = build_session("local[4]", "tillpoint-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": work, "spark.driver.memory": "6g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")
