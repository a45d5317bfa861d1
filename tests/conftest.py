from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from peermatch.session import STARTUP_SETTINGS, settings
from tests.made_up import write_tables
from tests.support import (
    ALL_CASES,
    SAMPLE,
    SPLIT,
    TIGHT_LIMITS,
    DatasetCase,
    sample_data_path,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=STARTUP_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        )
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.maxMetadataStringLength", "1000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd-rows"))


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    with settings(spark, TIGHT_LIMITS):
        yield


@pytest.fixture(params=ALL_CASES)
def case(
    request: pytest.FixtureRequest, spark: SparkSession, odd_data: str
) -> DatasetCase:
    if request.param == SPLIT:
        request.getfixturevalue("tight_limits")
    return DatasetCase(
        spark, sample_data_path("sf0.01") if request.param == SAMPLE else odd_data
    )
