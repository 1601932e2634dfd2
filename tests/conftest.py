"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reelscore.model.factors import FactorModel
from reelscore.model.storage import read_model_tables
from reelscore.session import build_session
from reelscore.sources.dataset import Dataset
from tests.odd_rows import make_edge_case_tables
from tests.support import add_rows

# Tests run many small one-off jobs, so tune the JVM for fast JIT compilation and a small, reused heap.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so test with a large UTC offset.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("reelscore tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample data sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(samples) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Dataset:
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="session")
def odd_model(spark, odd_dir) -> FactorModel:
    return read_model_tables(spark, odd_dir)


@pytest.fixture(scope="session")
def idle_dir(tmp_path_factory) -> str:
    """Return a data directory with a catalogue and a model, but no ratings, tags, requests or deliveries."""
    empty_tables = dict.fromkeys(
        ["ratings", "movie_tags", "rating_requests", "dat_lines", "csv_lines"], []
    )
    return add_rows(
        tmp_path_factory.mktemp("idle"), **make_edge_case_tables() | empty_tables
    )
