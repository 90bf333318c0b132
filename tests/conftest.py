import os
from contextlib import chdir

import pytest

from spokeflow.session import get_session

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
        # This zone's spring DST gap exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
    }
    # Start Spark in a temp directory so that, as on a cluster, executors can't import the package.
    with chdir(tmp_path_factory.mktemp("spark")):
        session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return _data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _data_folder("sf0.01")


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
