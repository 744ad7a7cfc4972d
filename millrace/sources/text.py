"""Line-based text file sources. Large files are read in parallel splits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.frames import broadcast_if_small, local_frame, union_inputs
from millrace.sources.inputs import scan_files, scan_matching, watch_matching
from millrace.sources.listing import iter_scan_groups
from millrace.sources.patterns import FilePattern
from millrace.streaming.runs import StreamRun

LINE_SCHEMA = "file_path string, file_time timestamp, split_start long, line string"


def read_text(
    spark: SparkSession, pattern: str, line_feeds_only: bool = False
) -> DataFrame:
    """Read one row per ``line``, with its ``file_path``, ``file_time`` and ``split_start``.

    Lines end at LF, CR or CRLF, or only at LF if ``line_feeds_only`` is set.
    """
    reader = spark.read.option("lineSep", "\n") if line_feeds_only else spark.read
    return as_lines(
        scan_matching(spark, reader.format("text"), FilePattern.parse(pattern))
    )


def watch_files(spark: SparkSession, pattern: str, run: StreamRun) -> DataFrame:
    """Stream lines in the same format as ``read_text``, reading each file once as it arrives."""
    reader = run.reader(spark).format("text")
    return as_lines(watch_matching(spark, reader, FilePattern.parse(pattern), run))


def read_listed_text(files: DataFrame, root: str) -> DataFrame:
    """Read the lines of the files listed in the ``file_path`` column of ``files``."""
    spark = files.sparkSession
    scans = [
        as_lines(scan_files(spark, spark.read.format("text"), root, paths))
        for _, paths in iter_scan_groups(files)
    ]
    return union_inputs(local_frame(spark, [], LINE_SCHEMA), *scans)


def as_lines(records: DataFrame) -> DataFrame:
    return records.withColumn("line", F.col("record.value")).drop("record")


def read_position() -> Column:
    """Return a sort key for the rows within a file. It must be evaluated before any shuffle."""
    return F.struct("split_start", F.monotonically_increasing_id().alias("row"))


def line_number_in_split() -> Column:
    """Return the 1-based line number within each split. It must be evaluated before any shuffle.

    Spark reads each split sequentially, so counting consecutive equal split IDs is enough.
    Only those IDs are sent to Python; the line contents are never transferred.
    """

    def number_lines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_id, last_number = None, 0
        for batch in batches:
            ids = batch.to_numpy()
            positions = np.arange(len(ids))
            is_split_start = np.concatenate(([ids[0] != last_id], ids[1:] != ids[:-1]))
            split_starts = np.maximum.accumulate(
                np.where(is_split_start, positions, -last_number)
            )
            line_numbers = positions - split_starts + 1
            last_id, last_number = ids[-1], line_numbers[-1]
            yield pa.array(line_numbers)

    line_number_udf = F.arrow_udf(number_lines, "long").asNondeterministic()
    return line_number_udf(F.xxhash64("file_path", "split_start"))


def add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based line number within each file, to all lines of a scan.

    The input is read twice and needs identical splits both times, so it must be a micro-batch,
    cached or checkpointed.
    """
    split_counts = lines.groupBy("file_path", "split_start").count()
    running_total = F.sum("count").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    split_offsets = split_counts.select(
        "file_path",
        "split_start",
        (running_total - F.col("count")).alias("_lines_before"),
    ).where(F.col("_lines_before") > 0)
    return (
        lines.withColumn("line_no", line_number_in_split())
        .join(broadcast_if_small(split_offsets), ["file_path", "split_start"], "left")
        .withColumn("line_no", F.col("line_no") + F.coalesce("_lines_before", F.lit(0)))
        .drop("_lines_before")
    )
