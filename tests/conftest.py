"""Shared fixtures. Set ``TEST_DATA_DIR`` to the folder containing the sample extracts."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from catchment.operators.ordering import ROWS_PER_BLOCK_SETTING
from catchment.session import build_session
from catchment.sources.layer import Layer
from tests.datasets import Dataset, write_corrupted_copy
from tests.rows import RawTableBuilder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to check that results are time zone independent.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(spark: SparkSession, data_dir: Path) -> Dataset:
    """Return the sample extracts, which contain typical data quality issues."""
    return Dataset(spark, data_dir / "sf0.01")


@pytest.fixture(scope="session")
def corrupted(
    spark: SparkSession, data_dir: Path, tmp_path_factory: pytest.TempPathFactory
) -> Dataset:
    """Return a copy of the smallest extracts with severe data quality issues injected."""
    folder = tmp_path_factory.mktemp("corrupted")
    write_corrupted_copy(data_dir / "sf0.001", folder, seed=1)
    return Dataset(spark, folder)


@pytest.fixture
def raw(spark: SparkSession) -> RawTableBuilder:
    return RawTableBuilder(spark)


@pytest.fixture
def layer(spark: SparkSession, tmp_path: Path) -> Layer:
    return Layer(spark, str(tmp_path / "layer"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Set Spark config values for one test and unset them on teardown."""
    changed_keys = []

    def set_conf(key: str, value: object) -> None:
        changed_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


@pytest.fixture
def tiny_blocks(configure: Callable[[str, object], None]) -> None:
    """Lower the block size so that groups of more than a few rows are too large for one task."""
    configure(ROWS_PER_BLOCK_SETTING, 7)
