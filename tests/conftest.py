import os
from collections.abc import Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from meterflow.session import build_session
from tests.awkward_data import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")

SETTINGS = {
    # Retry failed tasks once to mimic cluster behavior.
    "spark.master": "local[*, 2]",
    "spark.driver.memory": "4g",
    # The suite runs thousands of small jobs, each compiling its own generated code.
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms2g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "50",
    "spark.ui.retainedStages": "50",
    "spark.ui.showConsoleProgress": "false",
    # Use a time zone with DST to catch code that treats wall-clock times as instants.
    "spark.sql.session.timeZone": "America/New_York",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Start in an empty directory so that workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session("meterflow-tests", SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"]).absolute()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory, data_root: Path) -> Path:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, like=data_root / "sf0.001")
    return output_dir


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(
    request: pytest.FixtureRequest, data_root: Path, awkward_dir: Path
) -> Path:
    """Parametrize a test over the smallest sample dataset and the edge-case tables."""
    return awkward_dir if request.param == "awkward" else data_root / "sf0.001"
