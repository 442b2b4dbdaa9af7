"""Shared fixtures for the Spark session and sample data paths."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linkweave.operators import messaging, neighbourhoods, skew
from linkweave.session import create_session
from tests.support import LARGE_INPUT_CONFIG, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # A half-hour UTC offset exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    with create_session("linkweave tests", spark_config) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample wikis ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_wiki(sample_tables: Path) -> str:
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def medium_wiki(sample_tables: Path) -> str:
    return str(sample_tables / "sf0.01")


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force the large-input code paths on small inputs: many tasks, salting and no broadcasts."""
    monkeypatch.setattr(messaging, "MIN_EDGES_PER_TASK", 10)
    monkeypatch.setattr(neighbourhoods, "CROWD", 8)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    monkeypatch.setattr(skew, "MATCHES_PER_BLOCK", 3)
    with settings(spark, LARGE_INPUT_CONFIG):
        yield
