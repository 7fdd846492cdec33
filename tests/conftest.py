import os
from pathlib import Path

import pytest

from tests import awkward
from vouchgraph.graph.index import SHARD_SIZE_SETTING
from vouchgraph.operators.ordering import SLICE_ROWS_SETTING
from vouchgraph.session import build_session
from vouchgraph.sources.files import ManagedFolder


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Disable the optimizing JIT compiler: it costs more than it saves on thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(os.environ.get("TEST_MASTER", "local[*]"), settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a non-UTC session that triggers the large-table code paths on small inputs."""
    session = spark.newSession()
    session.conf.set(SHARD_SIZE_SETTING, "3")
    session.conf.set(SLICE_ROWS_SETTING, "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def datasets() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dataset(spark, tmp_path_factory) -> str:
    return awkward.write(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dataset(spark, tmp_path_factory) -> str:
    return awkward.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def rows_written(monkeypatch) -> list[int]:
    """Record the row count of each table written during the test, as a proxy for work done."""
    row_counts = []
    original_write = ManagedFolder.write

    def write_and_record_count(folder, *args, **metrics):
        observed_metrics = original_write(folder, *args, **metrics)
        row_counts.append(observed_metrics["n_rows"])
        return observed_metrics

    monkeypatch.setattr(ManagedFolder, "write", write_and_record_count)
    return row_counts
