"""Shared fixtures for the Spark session and input data directories."""

import os
from pathlib import Path

import pytest

from tapelake.lake import Lake
from tapelake.session import build_session
from tests import awkward_tables
from tests.support import write_tables


def sample_tables_path(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def spark():
    os.environ["LC_ALL"] = "C.UTF-8"
    # Use a time zone with DST and a half-hour offset to expose time zone dependencies.
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def tiny_dir():
    return sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_tables.build_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))
