"""Shared fixtures: the SparkSession and the input data directories for job tests."""

import os
from pathlib import Path

import pytest

from bilanlake.session import open_session
from bilanlake.sources.landing_zone import LandingZone
from bilanlake.sources.location import Location
from bilanlake.sources.warehouse import Warehouse
from tests import awkward_data


@pytest.fixture(scope="session")
def spark():
    """A SparkSession with a large UTC offset, to expose any dependence on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
    }
    session = open_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """A realistic dataset of about a thousand companies."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    """A dataset with enough companies to measure model accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """A small edge-case dataset with many nulls, ties, duplicates and boundary values."""
    return awkward_data.write_folder(
        tmp_path_factory.mktemp("awkward"), awkward_data.generate_tables()
    )


@pytest.fixture(scope="session")
def unstamped_dir(tmp_path_factory):
    """A dataset whose statements have null extraction timestamps and so belong to no snapshot."""
    tables = awkward_data.generate_tables()
    for row in tables["ratios_inpi_raw"]:
        row["extraction_timestamp"] = None
    return awkward_data.write_folder(tmp_path_factory.mktemp("unstamped"), tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A dataset in which every table is empty."""
    return awkward_data.write_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(spark, tmp_path):
    """An empty directory whose name contains glob and URL special characters."""
    return Location(spark, tmp_path / "work [1] é")


@pytest.fixture
def zone(folder):
    return LandingZone(folder / "landing")


@pytest.fixture
def warehouse(folder):
    return Warehouse(folder / "warehouse")
