"""Shared fixtures: a session-scoped SparkSession and the test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from parcelyard.operators.groups import ROWS_PER_TASK
from parcelyard.operators.joins import BROADCAST_THRESHOLD_KEY
from parcelyard.session import build_session
from parcelyard.warehouse import Warehouse
from tests.awkward_tables import write_edge_case_tables
from tests.support import configured


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "4g",
        # The optimizing JIT and full plan strings are not worth the overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-XX:+UseTransparentHugePages -Djdk.lang.Process.launchMechanism=VFORK"
        ),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("parcelyard-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_tables_path(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {scale_factor}.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def small_tables() -> str:
    return _sample_tables_path("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return _sample_tables_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture
def awkward_warehouse(spark: SparkSession, awkward_tables: str) -> Warehouse:
    return Warehouse(spark, awkward_tables)


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small inputs, in a time zone that observes DST."""
    settings = {
        ROWS_PER_TASK: 25,
        BROADCAST_THRESHOLD_KEY: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.session.timeZone": "America/New_York",
    }
    with configured(spark, settings):
        yield
