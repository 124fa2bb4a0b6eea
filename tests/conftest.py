"""Fixtures for the Spark session, sample data and forcing large-table code paths."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tablewright.__main__ import SESSION_SETTINGS
from tests.tables import simulate_large_tables, create_df, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 to sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(samples) -> str:
    """Return the path to a sample dataset large enough for model training."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_df(spark, schema, rows)


@pytest.fixture
def large(spark) -> Iterator[None]:
    """Run the test with the large-table plans, which use staging, slicing and salting."""
    with simulate_large_tables(spark):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request) -> None:
    """Run the test with both the small-table and large-table plans."""
    if request.param == "large":
        request.getfixturevalue("large")
