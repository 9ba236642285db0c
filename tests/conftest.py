"""Shared fixtures: a Spark session, the sample data, and a small edge-case dataset."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_dataset
from tramyard.session import create_local_session


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a session with DST transitions within the test data, which must not affect results."""
    conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "2g",
    }
    session = create_local_session(4, conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _get_sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
