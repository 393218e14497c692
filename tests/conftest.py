"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from ridelake.plans.silver.tables import QUEUE_LAYOUT
from ridelake.plans.warehouse import Warehouse
from ridelake.session import build_session
from ridelake.sources.day_table import DayTable
from ridelake.sources.lake import Lake
from tests import awkward_data
from tests.support import write_datasets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Use a time zone far from UTC with a DST transition in the data's date range; results must not depend on it."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.memory": "8g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample data in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_datasets(
        tmp_path_factory.mktemp("awkward"), **awkward_data.generate_datasets(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_datasets(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake_root(tmp_path):
    return tmp_path / "lake"


@pytest.fixture
def lake(spark, lake_root):
    return Lake(spark, str(lake_root))


@pytest.fixture
def queue_table(spark, tmp_path):
    return DayTable(spark, str(tmp_path / "queue"), QUEUE_LAYOUT)


@pytest.fixture
def warehouse(spark):
    return Warehouse.for_one_run(spark)
