import os
from collections.abc import Iterator

import pytest
from hypothesis import HealthCheck, Phase, settings
from pyspark.sql import SparkSession

from signalframe import build_session
from signalframe.sources.workspace import Workspace
from tests.support.odd_rows import make_edge_case_rows
from tests.support.rows import write_tables

# Each Hypothesis example runs a Spark job, so use few examples and batch many cases into each one.
settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    phases=[Phase.explicit, Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    options = {
        "spark.sql.shuffle.partitions": "4",
        # Stop AQE from coalescing small tables into one partition, which would leave partition boundaries untested.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8kb",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", options)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the smallest sample dataset (sf0.001)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001 and sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(
    spark: SparkSession, sample_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Write the sample tables plus edge-case rows to a temporary directory and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), make_edge_case_rows(), base=sample_dir
    )


@pytest.fixture
def workspace(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Workspace:
    return Workspace(spark, str(tmp_path_factory.mktemp("output")))
