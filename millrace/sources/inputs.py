"""Read input files, including those Spark treats as hidden.

Spark skips files and directories whose names start with a dot or an underscore, even when given
their full paths. Executors therefore stage copies of just those files under visible names, and
their rows keep the original paths and modification times. Every reader in this module returns the
``file_columns`` and a ``record`` struct.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from millrace import storage
from millrace.operators.frames import (
    for_each_partition,
    local_frame,
    repartition_across_cores,
    union_inputs,
)
from millrace.session import intermediate_location
from millrace.sources.listing import list_files
from millrace.sources.patterns import (
    HIDDEN_PATH_PATTERN,
    FilePattern,
    escape_glob,
    file_columns,
    parent_folder,
    relative_path,
)
from millrace.streaming.runs import StreamRun


@dataclass(frozen=True)
class StagedFiles:
    """A staging directory where ``a/_b.txt`` is copied to ``xa/x_b.txt/MODIFIED_MILLIS.txt``."""

    location: str

    @classmethod
    def for_stream(cls, run: StreamRun, pattern: FilePattern) -> StagedFiles:
        pattern_hash = hashlib.sha256(
            f"{pattern.root}/{pattern.glob}".encode()
        ).hexdigest()[:16]
        return cls(storage.join(run.checkpoint, "copies", pattern_hash))

    def add(self, files: DataFrame, root: str, again_if_modified: bool = False) -> None:
        """Copy each ``file_path`` under ``root`` that has not been staged yet."""

        def stage_file(path: str) -> None:
            staging_dir = storage.join(self.location, "x" + path.replace("/", "/x"))
            source_path = storage.join(root, path)
            staged_name = (
                f"{storage.modified_millis(source_path)}{posixpath.splitext(path)[1]}"
            )
            existing_copies = storage.list_data_files(staging_dir)
            if not existing_copies or (
                again_if_modified and staged_name not in existing_copies
            ):
                with (
                    storage.open_file(source_path) as source,
                    storage.create_file(
                        storage.join(staging_dir, staged_name)
                    ) as target,
                ):
                    target.writelines(storage.read_chunks(source))

        def stage_partition(batches: Iterator[pa.RecordBatch]) -> None:
            for batch in batches:
                for path in batch["file_path"].to_pylist():
                    stage_file(path)

        if not files.isEmpty():
            for_each_partition(
                repartition_across_cores(files.select("file_path")), stage_partition
            )

    def exist(self) -> bool:
        return next(storage.file_sizes(self.location), None) is not None

    def scan(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        path = F.regexp_replace(
            parent_folder(relative_path(self.location)), r"(\A|/)x", "$1"
        )
        modified_millis = F.regexp_extract("_metadata.file_name", r"\A-?\d+", 0).cast(
            "long"
        )
        file_metadata = [
            path.alias("file_path"),
            F.timestamp_millis(modified_millis).alias("file_time"),
            F.col("_metadata.file_block_start").alias("split_start"),
        ]
        reader = reader.options(recursiveFileLookup=True, pathGlobFilter="*")
        return _records(
            reader.load(escape_glob(storage.make_folder(self.location))), file_metadata
        )


def scan_matching(
    spark: SparkSession, reader: DataFrameReader, pattern: FilePattern
) -> DataFrame:
    """Read all files that match a pattern."""
    staged_files = StagedFiles(intermediate_location(spark))
    staged_files.add(_list_hidden_files(spark, pattern), pattern.root)
    rows = _scan_visible_files(reader, pattern)
    return (
        union_inputs(rows, staged_files.scan(reader)) if staged_files.exist() else rows
    )


def watch_matching(
    spark: SparkSession, reader: DataStreamReader, pattern: FilePattern, run: StreamRun
) -> DataFrame:
    """Return a stream that reads each matching file once, as it arrives."""
    staged_files = StagedFiles.for_stream(run, pattern)
    run.repeat(
        lambda: staged_files.add(_list_hidden_files(spark, pattern), pattern.root)
    )
    return _scan_visible_files(reader, pattern).union(staged_files.scan(reader))


def scan_files(
    spark: SparkSession, reader: DataFrameReader, root: str, paths: Sequence[str]
) -> DataFrame:
    """Read an explicit list of paths relative to ``root``."""
    hidden_paths = {path for path in paths if re.search(HIDDEN_PATH_PATTERN, path)}
    visible_paths = [
        escape_glob(storage.join(root, path))
        for path in paths
        if path not in hidden_paths
    ]
    scans = (
        [_records(reader.load(visible_paths), file_columns(root))]
        if visible_paths or not paths
        else []
    )
    if hidden_paths:
        staged_files = StagedFiles(intermediate_location(spark))
        staged_files.add(
            local_frame(spark, zip(hidden_paths), "file_path string"), root
        )
        scans.append(staged_files.scan(reader))
    return union_inputs(*scans)


def _list_hidden_files(spark: SparkSession, pattern: FilePattern) -> DataFrame:
    return list_files(spark, pattern).where(
        F.col("file_path").rlike(HIDDEN_PATH_PATTERN)
    )


def _scan_visible_files(
    reader: DataFrameReader | DataStreamReader, pattern: FilePattern
) -> DataFrame:
    row_struct = F.struct(*file_columns(pattern.root), F.struct("*").alias("record"))
    return pattern.scan(reader, row_struct.alias("_scanned")).select("_scanned.*")


def _records(rows: DataFrame, file_metadata: Sequence[Column]) -> DataFrame:
    return rows.select(*file_metadata, F.struct("*").alias("record"))
