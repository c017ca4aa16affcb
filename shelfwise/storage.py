"""Shared storage utilities: scratch directories, intermediate tables and file operations that Spark lacks.

Paths are resolved through the Hadoop FileSystem API, so they can refer to HDFS, an object store or local disk.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Typical size of a Parquet row group, the smallest unit that a task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "scoped_folders", default=None
)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``.

    It is removed when the application ends, or when the enclosing :func:`scratch_scope` does.
    """
    folder = application_scratch_dir(spark, label)
    scope = _scoped_folders.get()
    if scope is not None:
        scope.append(folder)
    return folder


def application_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a scratch directory that lasts until the application ends, ignoring any :func:`scratch_scope`."""
    folder = f"{_get_checkpoint_root(spark).rstrip('/')}/shelfwise-{label}-{uuid.uuid4().hex}"
    file_system, path = _get_fs_and_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in the block on exit, so long-running streams don't accumulate them."""
    created_folders: list[str] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            file_system, path = _get_fs_and_path(spark, folder)
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also allows column
    pruning for each consumer and gives the optimizer accurate size statistics.
    """
    return _write_and_reload(rows, scratch_dir(rows.sparkSession, "table"))


def materialize_and_clean_up(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build_fn`` and delete the intermediate scratch tables it created."""
    folder = scratch_dir(spark, "table")
    with scratch_scope(spark):
        return _write_and_reload(build_fn(), folder)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Create a reliable checkpoint. Cheaper than :func:`materialize` for iterative state that is read in full."""
    context = rows.sparkSession.sparkContext
    root = _get_checkpoint_root(rows.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return rows.checkpoint()


def materialize_with_metric(
    rows: DataFrame,
    metric: Column,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, Any]:
    """Return the materialized rows and the value of an aggregate metric computed in the same pass."""
    observation = Observation()
    materialized_df = materialize_fn(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"]


def spread(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a stored table across all cores if it has fewer row groups than cores, judging by its size."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, unique_key)
        if estimate_size_bytes(rows) < num_cores * ROW_GROUP_BYTES
        else rows
    )


def create_small_dataframe(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small driver-side data, such as model coefficients, without starting Python workers."""
    return spark.createDataFrame(pa.table(dict(columns)), schema)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a plain scan is the total file size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_materialized(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a plain scan, which has a known size and no transformations to recompute."""
    return rows._jdf.queryExecution().optimizedPlan().children().isEmpty()


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so that it resolves the same way in any context."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.exists(path)


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list data files with their ``path`` and ``length``. Contents are read only if selected."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(location)
    )


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist."""
    file_system, path = _get_fs_and_path(spark, location)
    file_system.mkdirs(path)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file as bytes."""
    file_system, path = _get_fs_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, location).decode()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a UTF-8 text file using :func:`create_file`."""
    create_file(spark, location, text.encode())


def create_file(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists."""
    file_system, path = _get_fs_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-"))
    return context.getCheckpointDir()


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
