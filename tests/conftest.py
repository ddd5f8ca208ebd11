from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tellerlake.session import build_session
from tests.awkward import write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+ExitOnOutOfMemoryError",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unhelpful_spark(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session with auto-broadcast disabled to exercise shuffle joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 extracts."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory: pytest.TempPathFactory) -> str:
    extract_dir = tmp_path_factory.mktemp("awkward")
    write_extract(extract_dir, seed=1)
    return str(extract_dir)
