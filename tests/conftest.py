import os
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from ledgersieve.session import build_session
from tests.building import LARGE_TABLE_CONF, settings, write_edge_case_dataset

SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.stage.maxConsecutiveAttempts": "50",
    "spark.ui.showConsoleProgress": "false",
    # The JVM's optimising compiler is not worth its overhead for thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def small_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def large_table_plans(spark) -> Iterator[None]:
    """Force the large-table query plans on small test inputs."""
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def both_plans(request, spark) -> Iterator[None]:
    """Run a test with both the small-table and the large-table query plans."""
    with settings(spark, LARGE_TABLE_CONF if request.param == "large" else {}):
        yield


@pytest.fixture
def lost_shuffle_outputs(spark) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle outputs.

    The interval backs off exponentially so that jobs finish even on a slow machine.
    """
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def remove_shuffle_outputs() -> None:
        interval_seconds = 0.3
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval_seconds *= 1.2

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    yield
    stop_event.set()
    thread.join()
