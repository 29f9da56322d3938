import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1000")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(
                name, str(value).lower() if isinstance(value, bool) else str(value)
            )

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def no_broadcasts(configure):
    """Disable broadcast joins to exercise the code paths for large tables."""
    configure(
        {
            "spark.paysift.broadcastLimitBytes": -1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so that small shuffles span multiple tasks, as large ones do."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


def _get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1")
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())
