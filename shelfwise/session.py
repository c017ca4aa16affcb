"""SparkSession builder and helpers. The defaults are tuned for this library, but any session works."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from shelfwise import storage

Result = TypeVar("Result")

_contexts_with_package: WeakSet[SparkContext] = WeakSet()

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs and micro-batches reuse more distinct stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets a task write valid and rejected records concurrently instead of sorting them first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``DEFAULT_SETTINGS``, which only ``settings`` can override.

    If ``master`` is omitted, the one passed to ``spark-submit`` is used.
    """
    builder = SparkSession.builder.appName("shelfwise").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless it was imported from an archive, which they already have."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    if sc in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.write(module, module.relative_to(package_dir.parent))
    zip_path = f"{storage.application_scratch_dir(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    storage.create_file(spark, zip_path, buffer.getvalue())
    sc.addPyFile(zip_path)
    _contexts_with_package.add(sc)


def with_capped_shuffle_partitions(
    spark: SparkSession, required_partitions: int
) -> SparkSession:
    """Return a session with shuffle partitions capped at ``max(required_partitions, defaultParallelism)``."""
    max_partitions = max(required_partitions, spark.sparkContext.defaultParallelism)
    if int(spark.conf.get("spark.sql.shuffle.partitions")) <= max_partitions:
        return spark
    # Cloning preserves runtime settings, which newSession() would drop.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    session.conf.set("spark.sql.shuffle.partitions", max_partitions)
    return session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so their Spark jobs can use otherwise idle cores."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
    return [future.result() for future in futures]
