"""Session configuration, the shared work folder and concurrent Spark actions."""

from __future__ import annotations

import io
import tempfile
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import SparkSession

from millrace import storage

T = TypeVar("T")

# Settings required for correctness: timestamps are UTC with microsecond precision, and duplicate
# JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance-only settings that must be applied before the session starts. Streams rebuild the same
# large expressions every micro-batch, so disable call site capture and enlarge the codegen cache.
TUNING_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

MAX_CONCURRENT_ACTIONS = 30

_INTERMEDIATE_FOLDER_KEY = "millrace.passingFolder"

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session configured for millrace jobs."""
    builder = SparkSession.builder.appName("millrace").config(
        map=TUNING_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session for millrace jobs. This is idempotent."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    sc = spark.sparkContext
    default_settings = {
        # Split skewed join partitions across tasks, even at the cost of an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Allow AQE to change the output partitioning of cached plans too.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # By default Spark runs one listing task per path, which costs more than reading a small file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": sc.defaultParallelism,
    }
    for name, value in default_settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    if sc not in _prepared_contexts:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(get_shared_folder(spark))
        _ship_package(spark)
        _prepared_contexts.add(sc)
    return spark


@contextmanager
def temporary_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a temporary folder in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.mkdtemp(prefix="millrace-")


def create_work_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage and return its path."""
    return storage.RunScopedFolder(get_shared_folder(spark)).location


@contextmanager
def passing_results(spark: SparkSession) -> Iterator[None]:
    """Scope intermediate results to a block, such as one micro-batch, and delete them on exit."""
    sc = spark.sparkContext
    folder = storage.RunScopedFolder(get_shared_folder(spark))
    previous_location = sc.getLocalProperty(_INTERMEDIATE_FOLDER_KEY)
    sc.setLocalProperty(_INTERMEDIATE_FOLDER_KEY, folder.location)
    try:
        yield
    finally:
        sc.setLocalProperty(_INTERMEDIATE_FOLDER_KEY, previous_location)
        folder.remove()


def intermediate_location(spark: SparkSession) -> str:
    """Return a unique shared storage path, deleted when any enclosing ``passing_results`` exits."""
    parent = spark.sparkContext.getLocalProperty(
        _INTERMEDIATE_FOLDER_KEY
    ) or get_shared_folder(spark)
    return storage.join(parent, f"millrace-{storage.unique_name()}")


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers so they don't need it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        _add_sources(archive, resources.files(__package__), __package__)
    location = storage.join(
        create_work_folder(spark), f"millrace-{storage.unique_name()}.zip"
    )
    spark.sparkContext.addPyFile(storage.write_bytes(location, buffer.getvalue()))


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
