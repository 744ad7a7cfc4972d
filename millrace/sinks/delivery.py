"""Commit protocol that publishes each file exactly once, fully written and under its final name.

Files are written to a hidden staging folder and then moved. A manifest is saved between the two
steps. If a micro-batch is retried, the manifest prevents a duplicate write, and only the files
still in staging are moved.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace import storage
from millrace.operators.frames import for_each_partition, local_frame
from millrace.streaming.runs import Batch

T = TypeVar("T")

_STAGING_FOLDER = "_staging"
_MAX_MOVE_THREADS = 16

# Above this file count, moves run on the executors, because every object store move is a copy.
MAX_DIRECT_MOVES = 500


def write_and_commit(
    root: str,
    write_fn: Callable[[str], object],
    batch: Batch | None = None,
    place: Callable[[str], str] = str,
) -> list[str]:
    """Stage a Spark writer's output, then move each file to ``place(name)`` under ``root``.

    Returns the paths committed by this call. For more than a few files per task, use
    ``write_and_commit_partitions``.
    """
    attempt_id = _run_once_per_batch(root, batch, lambda: _stage_files(root, write_fn))

    def commit_files(names: Iterable[str]) -> None:
        _move_files(root, attempt_id, names, place)

    staged_files = _waiting(root, attempt_id)
    if len(staged_files) <= MAX_DIRECT_MOVES:
        commit_files(staged_files)
    else:
        _run_on_executors(SparkSession.active(), staged_files, commit_files)
    return list(map(place, staged_files))


def write_and_commit_partitions(
    rows: DataFrame,
    root: str,
    write_fn: Callable[[str, Iterator[pa.RecordBatch]], object],
    batch: Batch | None = None,
) -> None:
    """Stage each partition with ``write_fn``, then commit. File names must be unique across tasks.

    Executors also list and move the files, so the driver tracks one attempt ID per task regardless
    of the file count. Output from failed or discarded speculative attempts is never committed.
    """

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"attempt": [_stage_files(root, lambda folder: write_fn(folder, batches))]}
        )

    def stage_all() -> list[str]:
        return [
            row.attempt
            for row in rows.mapInArrow(stage_partition, "attempt string").collect()
        ]

    def commit_attempts(attempt_ids: Iterable[str]) -> None:
        for attempt_id in attempt_ids:
            _move_files(root, attempt_id, _waiting(root, attempt_id))

    _run_on_executors(
        rows.sparkSession, _run_once_per_batch(root, batch, stage_all), commit_attempts
    )


def parse_partition_value(path: str) -> str:
    """Extract the partition value from a Hive-style ``column=value/file`` path."""
    return unquote(path.partition("/")[0].partition("=")[2])


def _run_once_per_batch(root: str, batch: Batch | None, action: Callable[[], T]) -> T:
    """Run ``action``, or return its result from the manifest if it already ran for this batch."""
    staging_folder = storage.make_folder(storage.join(root, _STAGING_FOLDER))
    if batch is None:
        return action()
    manifest_path = storage.join(staging_folder, f"{batch.token}.json")
    if not storage.exists(manifest_path):
        storage.write_json(manifest_path, action())
    return storage.read_json(manifest_path)


def _stage_files(root: str, write_fn: Callable[[str], object]) -> str:
    attempt_id = storage.unique_name()
    write_fn(storage.join(root, _STAGING_FOLDER, attempt_id))
    return attempt_id


def _waiting(root: str, attempt_id: str) -> list[str]:
    entries = storage.list_data_files(storage.join(root, _STAGING_FOLDER, attempt_id))
    return [name for name, entry in entries.items() if entry.size]


def _move_files(
    root: str, attempt_id: str, names: Iterable[str], place: Callable[[str], str] = str
) -> None:
    def move_file(name: str) -> None:
        target = storage.join(root, place(name))
        try:
            storage.move(storage.join(root, _STAGING_FOLDER, attempt_id, name), target)
        except FileNotFoundError:
            # A lost task may already have moved this file.
            if not storage.is_file(target):
                raise

    with ThreadPoolExecutor(_MAX_MOVE_THREADS) as pool:
        list(pool.map(move_file, names))


def _run_on_executors(
    spark: SparkSession, names: list[str], func: Callable[[Iterable[str]], None]
) -> None:
    def process_partition(batches: Iterator[pa.RecordBatch]) -> None:
        func(
            name
            for record_batch in batches
            for name in record_batch["name"].to_pylist()
        )

    for_each_partition(local_frame(spark, zip(names), "name string"), process_partition)
