import os

import pytest

from paysieve.session import build_session
from tests.awkward import write_edge_case_export, write_export


@pytest.fixture(scope="session")
def spark():
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving and a half-hour offset exposes any use of local time.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("paysieve-tests", options)
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_export():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_export():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory):
    return write_edge_case_export(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory):
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "awkward", "empty"])
def export(request):
    return request.getfixturevalue(f"{request.param}_export")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
