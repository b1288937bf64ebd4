"""Shared fixtures for the Spark session and input directories."""

import contextlib

import pytest

from episurv.session import build_session
from tests.helpers import get_data_dir, write_inputs
from tests.odd_inputs import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone far from UTC and with daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.memory": "6g",
    }
    # Start Spark outside the repository so its Python workers cannot import the package, just as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", conf)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["generated", "odd"])
def input_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")
