from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from tests.settings import LARGE_DATA_CONF, overridden
from tierline import Lakehouse, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def lake(spark) -> Lakehouse:
    return Lakehouse.scratch(spark)


def _sample_data_path(dataset: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {dataset}"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{dataset}"


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return _sample_data_path("sf0.001")


@pytest.fixture(scope="session")
def larger_folder() -> str:
    return _sample_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["odd_folder", "larger_folder"])
def either_folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with overridden(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["small", "as_if_large"])
def either_size(spark, request) -> Iterator[None]:
    with overridden(spark, request.param):
        yield
