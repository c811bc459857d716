import os
from pathlib import Path

import pytest

from tallymill.session import build_session
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import FORCE_SHUFFLE_CONFIG, session_settings, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tallymill-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark):
    """Yield the Spark session configured to force shuffles, so small inputs run as they would at scale."""
    with session_settings(spark, FORCE_SHUFFLE_CONFIG):
        yield spark


@pytest.fixture(scope="session")
def given_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, given_dir):
    return write_tables(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_TABLES, like=given_dir
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, given_dir):
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        {name: [] for name in EDGE_CASE_TABLES},
        like=given_dir,
    )


@pytest.fixture(params=["given", "odd", "empty"])
def data_dir(request):
    """Parametrize over the test datasets. The edge-case rows are also shuffled across many partitions."""
    if request.param == "odd":
        request.getfixturevalue("scattered")
    return request.getfixturevalue(f"{request.param}_dir")
