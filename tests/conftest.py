from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tastemill.session import get_spark_session
from tastemill.sources.workspace import Workspace
from tests.awkward_tables import make_edge_case_tables, write_tables


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "10g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_spark_session("tastemill-tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def workspace(spark: SparkSession, tmp_path) -> Workspace:
    return Workspace.open(spark, str(tmp_path / "output"))
