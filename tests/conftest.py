"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from hazegrid.session import (
    MAX_BROADCAST_ROWS,
    MAX_GROUP_ROWS,
    build_session,
    overridden,
)

pytest.register_assert_rewrite("tests.comparing")


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR to compare queries on",
    )


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def data_dir(request: pytest.FixtureRequest) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the thresholds so small inputs exercise the code paths for skewed groups and non-broadcast joins."""
    limits = {
        MAX_GROUP_ROWS: "20",
        MAX_BROADCAST_ROWS: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, limits):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def both_paths(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default limits and once with ``tight_limits``."""
    if request.param == "split groups":
        request.getfixturevalue("tight_limits")
