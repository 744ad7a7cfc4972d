"""File listings as DataFrames."""

from __future__ import annotations

import posixpath
import re
from collections import deque
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.operators.frames import materialize, local_frame, repartition_across_cores
from millrace.sources.patterns import FilePattern

FILES_PER_SCAN = 50_000

_LISTING_SCHEMA = "file_path string, size_bytes long"
_MAX_DIRECT_FILES = 20_000
_LONGEST_PATH, _LONGEST_NAME = 1024, 255

# Auxiliary files that Spark and this library write alongside data: success markers, checksums,
# uncommitted output and archive catalogs.
_MARKER_PATTERN = (
    r"_SUCCESS\z|\.[^/]*\.crc\z"
    r"|(?:_temporary|_staging|_spark_metadata|\.spark-staging[^/]*|_catalog/(?:_versions|data))/"
)


def list_files(
    spark: SparkSession,
    pattern: FilePattern,
    markers: bool = False,
    direct_folders: int = 128,
) -> DataFrame:
    """Return the ``file_path`` and ``size_bytes`` of all matching files, including empty ones.

    In-progress files are skipped, as are Spark's marker files unless ``markers`` is set.
    The driver lists up to ``direct_folders`` directories breadth-first. Any remaining subtrees
    are listed on the executors.
    """
    files, pending_dirs = [], deque([""])
    max_depth = None if "**" in pattern.glob else pattern.glob.count("/")
    for _ in range(direct_folders):
        if not pending_dirs or len(files) > _MAX_DIRECT_FILES:
            break
        directory = pending_dirs.popleft()
        for name, entry in storage.list_folder(
            storage.join(pattern.root, directory)
        ).items():
            path = posixpath.join(directory, name)
            if entry.is_file:
                files.append((path, entry.size))
            elif max_depth is None or path.count("/") < max_depth:
                pending_dirs.append(path)

    def list_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for subtree in batch["folder"].to_pylist():
                entries = storage.list_folder(
                    storage.join(pattern.root, subtree), recursive=True
                )
                subtree_files = [
                    {
                        "file_path": posixpath.join(subtree, name),
                        "size_bytes": entry.size,
                    }
                    for name, entry in entries.items()
                    if entry.is_file
                ]
                if subtree_files:
                    yield pa.RecordBatch.from_pylist(subtree_files)

    listing = local_frame(spark, files, _LISTING_SCHEMA)
    if pending_dirs:
        subtrees = local_frame(
            spark, [(directory,) for directory in pending_dirs], "folder string"
        )
        listing = materialize(
            listing.union(
                repartition_across_cores(subtrees).mapInArrow(
                    list_subtrees, _LISTING_SCHEMA
                )
            )
        )
    exclude_regex = re.escape(storage.DRAFT_PREFIX) + (
        "" if markers else f"|{_MARKER_PATTERN}"
    )
    path = F.col("file_path")
    return listing.where(
        pattern.matches(path) & ~path.rlike(rf"(?:\A|/)(?:{exclude_regex})")
    )


def file_exists(root: str, path: Column) -> Column:
    """Check whether ``path``, which may be arbitrary text, names a single file under ``root``."""

    def exists(name: str) -> bool:
        segments = name.encode().split(b"/")
        if (
            len(name) > _LONGEST_PATH
            or max(map(len, segments)) > _LONGEST_NAME
            or "\0" in name
        ):
            return False
        return not {b"", b".", b".."} & set(segments) and storage.is_file(
            storage.join(root, name)
        )

    def check_paths(paths: pa.Array) -> pa.Array:
        return pa.array(map(exists, paths.to_pylist()), pa.bool_())

    return F.arrow_udf(check_paths, "boolean").asNondeterministic()(path)


def iter_scan_groups(files: DataFrame, *keys: str) -> Iterator[tuple[tuple, list[str]]]:
    """Yield distinct paths grouped by the ``keys`` columns, in batches small enough for one scan.

    Spark needs a list of paths to plan a scan, so the driver fetches them one partition at a time.
    """
    paths_df = (
        files.select(*keys, "file_path")
        .distinct()
        .sortWithinPartitions(*keys, "file_path")
    )
    for key, rows in groupby(paths_df.toLocalIterator(), lambda row: row[:-1]):
        for group in batched(rows, FILES_PER_SCAN):
            yield key, [row.file_path for row in group]
