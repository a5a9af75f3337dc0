"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Scratch directories created in the innermost `short_lived_scratch` block, if any.
_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def _get_fs_and_path(
    spark: SparkSession, path: str | JavaObject
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_visible_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory, skipping the hidden names Spark ignores. Return [] if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return [name for name in names if not name.startswith(("_", "."))]


def write_json(spark: SparkSession, path: str, content: object) -> None:
    """Write a small JSON value, such as a job's progress marker, to a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(bytearray(json.dumps(content).encode()))


def read_json(spark: SparkSession, path: str) -> object | None:
    """Parse a file's last line as JSON. Return None if the file is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        content = bytes(stream.readAllBytes())
    try:
        return json.loads(content.rpartition(b"\n")[2])
    except json.JSONDecodeError:
        return None


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it is missing, and return its fully qualified URI."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch directory shared by all executors, by default deleted on application exit."""
    path = (
        f"{get_shared_folder(spark).rstrip('/')}/loadswing-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    scratch_paths = _scoped_scratch_paths.get()
    if scratch_paths is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scratch_paths.append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate across batches."""
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            _remove_scratch(spark, path)


def _remove_scratch(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory for intermediate results. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = Path(tempfile.mkdtemp(prefix="loadswing-")).as_uri()
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    fs.deleteOnExit(hadoop_path)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once into a scratch table, which truncates lineage and survives executor loss."""
    return _materialize_to(create_scratch_folder(df.sparkSession, label), df)


def _materialize_to(folder: str, df: DataFrame) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


class ScratchTableChain:
    """Scratch tables for a sequence of steps that each depend only on the previous result."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._latest: str | None = None

    def store(self, label: str, step: Callable[[], DataFrame]) -> DataFrame:
        """Materialize the result of `step`, then delete its scratch data and the previous result."""
        folder = create_scratch_folder(self._spark, label)
        with short_lived_scratch(self._spark):
            materialized_df = _materialize_to(folder, step())
        if self._latest:
            _remove_scratch(self._spark, self._latest)
        self._latest = folder
        return materialized_df


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df`. Faster than `materialize` for a small table that is always read in full."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()
