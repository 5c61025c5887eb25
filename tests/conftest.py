import os
from pathlib import Path

import pytest

from aeromart.operators.skew import MIN_SLICE_ROWS_SETTING
from aeromart.session import build_session
from aeromart.sources.warehouse import Warehouse
from tests import made_up


def pytest_addoption(parser):
    parser.addoption(
        "--datasets",
        default="awkward",
        help="data on which every job is compared with its SQL: awkward, empty, or folders of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "dataset_name" in metafunc.fixturenames:
        metafunc.parametrize(
            "dataset_name",
            metafunc.config.getoption("--datasets", "awkward").split(","),
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession whose session and JVM time zones observe DST, with skew handling even on tiny tables."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-Duser.timezone=Europe/Berlin",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            MIN_SLICE_ROWS_SETTING: "20",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(tmp_path_factory):
    """Provide a function that resolves a dataset name to its directory."""
    generated_dirs = {
        "awkward": made_up.write_tables(
            tmp_path_factory.mktemp("awkward"), made_up.make_edge_case_tables()
        ),
        "empty": made_up.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }
    return lambda name: generated_dirs.get(name) or str(
        Path(os.environ["TEST_DATA_DIR"]) / name
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))
