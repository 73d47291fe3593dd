from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from adledger.registry import all_queries
from adledger.session import build_session
from adledger.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables

pytest.register_assert_rewrite("tests.by_hand", "tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Listing a few local directories is faster without a Spark job, and generated code is compiled only once.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone with a large UTC offset and daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def sources_of(spark: SparkSession, tmp_path: Path) -> Callable[..., Warehouse]:
    """Return a factory that builds a source warehouse from lists of rows. Omitted tables are empty."""
    dir_ids = count()
    return lambda **tables: Warehouse(
        spark, str(write_tables(tmp_path / f"sources{next(dir_ids)}", **tables))
    )


@pytest.fixture
def answer(
    spark: SparkSession, sources_of: Callable[..., Warehouse]
) -> Callable[..., DataFrame]:
    """Return a function that runs a named query on source tables built from lists of rows."""
    return lambda name, **tables: all_queries()[name](spark, sources_of(**tables).root)


@pytest.fixture
def target(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "target"))


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session config, restoring the original values after the test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
