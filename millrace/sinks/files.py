"""Writers for sharded, partitioned and windowed files."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from millrace import storage
from millrace.arguments import validate_choice
from millrace.codecs.avro import AVRO_FORMAT
from millrace.functions.columns import column
from millrace.functions.csv_text import format_cell, join_cells
from millrace.functions.times import (
    MINUTE_FOLDER_TEMPLATE,
    format_folder_template,
    window_end,
    parse_window_seconds,
)
from millrace.operators.frames import for_each_partition, materialize, local_frame
from millrace.operators.ordering import join_line_blocks
from millrace.session import temporary_settings
from millrace.sinks.delivery import write_and_commit, parse_partition_value
from millrace.sources.patterns import parent_folder
from millrace.streaming.runs import Batch

FORMATS = {"text": "text", "json": "json", "avro": AVRO_FORMAT, "parquet": "parquet"}

# Partition columns for each time granularity.
GRAINS = {
    "monthly": ("year", "month"),
    "daily": ("year", "month", "day"),
    "hourly": ("year", "month", "day", "hour"),
}

_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"
}


def file_writer(
    rows: DataFrame, file_format: str, shards: int | None = None
) -> DataFrameWriter:
    """Return a writer for ``shards`` files, or by default one file per task with no shuffle."""
    validate_choice("the file format", file_format, FORMATS)
    return (rows.repartition(shards) if shards else rows).write.format(
        FORMATS[file_format]
    )


def write_text(lines_df: DataFrame, folder: str, shards: int | None = None) -> None:
    file_writer(lines_df, "text", shards).save(folder)


def write_parquet(rows: DataFrame, folder: str, shards: int | None = None) -> None:
    file_writer(rows, "parquet", shards).save(folder)


def write_avro(
    rows: DataFrame, folder: str, shards: int | None = None, schema: dict | None = None
) -> None:
    writer = file_writer(rows, "avro", shards)
    (writer.option("avroSchema", json.dumps(schema)) if schema else writer).save(folder)


def append_files(
    rows: DataFrame, folder: str, file_format: str, batch: Batch | None = None
) -> None:
    """Append files to a folder without exposing partial files to concurrent readers."""
    write_and_commit(folder, file_writer(rows, file_format).save, batch)


def export_csv(
    rows: DataFrame,
    folder: str,
    shards: int | None = None,
    records_per_file: int = 100_000,
) -> None:
    """Write headerless CSV that distinguishes nulls from empty strings, then ``schema.json``."""
    cells = [format_cell(column(field.name), field.dataType) for field in rows.schema]
    writer = file_writer(rows.select(join_cells(cells)), "text", shards)
    storage.require_empty(folder)
    write_and_commit(
        folder,
        writer.option("maxRecordsPerFile", records_per_file).save,
        place=lambda name: name.removesuffix(".txt") + ".csv",
    )
    storage.write_json(storage.join(folder, "schema.json"), dict(rows.dtypes))


def write_time_partitioned(
    rows: DataFrame,
    folder: str,
    time_column: str,
    grain: str = "daily",
    file_format: str = "parquet",
) -> DataFrame:
    """Add rows to folders like ``year=2024/month=2/day=9``, and list the partitions written.

    A partition gets one file, unless it is so large that it is worth splitting over tasks.
    """
    validate_choice("the grain", grain, GRAINS)
    partition_cols = GRAINS[grain]
    if conflicts := set(partition_cols) & {name.lower() for name in rows.columns}:
        raise ValueError(
            f"the columns {sorted(conflicts)} clash with the partition folders"
        )
    dated_df = rows.withColumns(
        {unit: F.extract(F.lit(unit), column(time_column)) for unit in partition_cols}
    )
    writer = file_writer(
        dated_df.hint("rebalance", *partition_cols), file_format
    ).partitionBy(*partition_cols)
    written_paths = [(path,) for path in write_and_commit(folder, writer.save)]
    files_df = local_frame(rows.sparkSession, written_paths, "file_path string")
    partitions = files_df.groupBy(parent_folder("file_path").alias("folder"))
    return partitions.agg(F.count("*").alias("file_count")).select(
        F.concat(F.lit(storage.join(folder, "")), "folder").alias("location"),
        *[
            F.regexp_extract("folder", rf"{unit}=(\d+)", 1).try_cast("int").alias(unit)
            for unit in partition_cols
        ],
        "file_count",
    )


@dataclass(frozen=True)
class WindowedFileSink:
    """Writes one folder per tumbling window, named by applying ``template`` to the window end."""

    location: str
    file_format: str = "text"
    window: str = "5m"
    template: str = MINUTE_FOLDER_TEMPLATE
    shards: int | None = None
    prefix: str = ""

    @property
    def interval(self) -> str:
        """The trigger interval that keeps the number of files per window low."""
        return f"{parse_window_seconds(self.window)} seconds"

    def folder(self, timestamp: Column) -> Column:
        return format_folder_template(
            window_end(timestamp, self.window), self.template
        ).alias("folder")

    def write(self, rows: DataFrame, batch: Batch | None = None) -> None:
        write_to_folders(
            rows, self.location, self.file_format, self.shards, batch, self.prefix
        )


def write_to_folders(
    rows: DataFrame,
    root: str,
    file_format: str,
    shards: int | None = None,
    batch: Batch | None = None,
    prefix: str = "",
) -> None:
    """Append rows under ``root``, partitioned by the path in their ``folder`` column.

    If set, ``shards`` caps the number of files written per folder. Otherwise each folder gets one
    file, except that skewed folders are split to balance the tasks.
    """
    if shards:
        shard_id = F.pmod(F.monotonically_increasing_id(), F.lit(shards))
        # Materialize the shard IDs, which are nondeterministic and could change on a task retry.
        sharded_df = materialize(rows.withColumn("_shard", shard_id))
        partitioned_df = sharded_df.repartition("folder", "_shard").drop("_shard")
    else:
        partitioned_df = rows.hint("rebalance", "folder")

    def get_target_path(name: str) -> str:
        return posixpath.join(
            parse_partition_value(name), prefix + posixpath.basename(name)
        )

    # Micro-batches are often small but span many folders, and AQE would coalesce them into one task.
    # Each stream has its own session, so this setting does not affect other queries.
    with temporary_settings(rows.sparkSession, _SMALL_PARTITION_CONF if batch else {}):
        write_and_commit(
            root,
            file_writer(partitioned_df, file_format).partitionBy("folder").save,
            batch,
            get_target_path,
        )


def write_named_files(
    parts_df: DataFrame, root: str, head: str = "", separator: str = "", tail: str = ""
) -> None:
    """Write one file per ``file_path``, concatenating its ``content`` values in ``part`` order.

    Files are distributed across tasks and streamed, so they need not fit in memory. The optional
    ``modified_at`` column sets the file's modification time.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for path, file_parts in groupby(rows, lambda row: row[0]):
            location, mtime = storage.join(root, path), None
            with storage.create_file(location) as output_file:
                for i, (_, content, mtime_us) in enumerate(file_parts):
                    output_file.write((separator if i else head).encode() + content)
                    mtime = mtime_us
                output_file.write(tail.encode())
            if mtime is not None:
                storage.set_modified(location, mtime)

    mtime_us = (
        F.unix_micros("modified_at")
        if "modified_at" in parts_df.columns
        else F.lit(None)
    )
    sorted_df = parts_df.repartition("file_path").sortWithinPartitions(
        "file_path", "part"
    )
    storage.make_folder(root)
    contents_df = sorted_df.select(
        "file_path", F.col("content").cast("binary"), mtime_us.cast("long")
    )
    for_each_partition(contents_df, write_partition)


def write_line_files(lines_df: DataFrame, root: str) -> None:
    """Write rows of ``file_path``, ``line_no``, ``line`` and optionally ``file_time`` as files."""
    mtime_aggs = (
        [F.max("file_time").alias("modified_at")]
        if "file_time" in lines_df.columns
        else []
    )
    blocks_df = join_line_blocks(lines_df, "\n", *mtime_aggs)
    parts_df = blocks_df.withColumnsRenamed({"block": "part", "text": "content"})
    write_named_files(parts_df, root, separator="\n", tail="\n")


def write_failure_list(failures_df: DataFrame, location: str) -> None:
    """Write one CSV file with the header ``Filename,Error``."""
    folder, name = posixpath.split(location)
    record = join_cells([F.col("file_path"), F.col("failure.error")])
    records_df = failures_df.select(
        F.col("file_path").alias("part"), record.alias("content")
    )
    header_df = failures_df.sparkSession.range(1).select(
        F.lit(""), F.lit("Filename,Error")
    )
    parts_df = records_df.union(header_df).withColumn("file_path", F.lit(name))
    write_named_files(parts_df, folder, separator="\n", tail="\n")
