from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, SparkSession

from loadswing import build_session
from loadswing.operators.chunks import CHUNK_ROWS_SETTING
from loadswing.operators.joins import BROADCAST_BYTES_SETTING
from tests.awkward_fleet import write_edge_case_fleet

pytest.register_assert_rewrite("tests.helpers")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            # Tiny tables don't need large memory pages or benefit from slow C2 JIT compilation.
            "spark.buffer.pageSize": "256k",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark: SparkSession) -> SparkSession:
    """Return a session that forces large-scale code paths on small data, in a DST time zone."""
    session = spark.newSession()
    session.conf.set(CHUNK_ROWS_SETTING, "7")
    session.conf.set(BROADCAST_BYTES_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    return session


@pytest.fixture(params=["spark", "strained"], ids=["whole", "chunked"])
def session(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture
def opened(monkeypatch: pytest.MonkeyPatch) -> set[Path]:
    """Record the non-staging Parquet paths Spark is asked to read. Clear the set to reset it."""
    read_paths = set()
    original_read = DataFrameReader.parquet

    def read_and_record(reader, *paths):
        read_paths.update(Path(path) for path in paths if "_staging" not in path)
        return original_read(reader, *paths)

    monkeypatch.setattr(DataFrameReader, "parquet", read_and_record)
    return read_paths


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample fleets `sf0.001`, `sf0.01` and `sf0.1`."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_fleet(tmp_path_factory: pytest.TempPathFactory) -> str:
    fleet_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_fleet(fleet_dir)
    return str(fleet_dir)
