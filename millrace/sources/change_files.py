"""Streaming source for CDC files and dead-letter records that are due for retry."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.arguments import validate_choice
from millrace.functions.binary import decode_utf8_lossy
from millrace.functions.columns import is_true
from millrace.operators.changes import ENVELOPE_FIELDS, envelopes_to_json
from millrace.operators.failures import fail_when, split, with_failure_column
from millrace.operators.frames import (
    broadcast_if_small,
    materialize,
    repartition_across_cores,
    union_inputs,
)
from millrace.sources.formats import avro_reader, inspect_avro_files
from millrace.sources.inputs import scan_files, watch_matching
from millrace.sources.listing import file_exists, iter_scan_groups
from millrace.sources.messages import Notifications
from millrace.sources.patterns import FilePattern
from millrace.sources.text import read_listed_text, read_position, watch_files
from millrace.streaming.dead_letter_queue import QUEUE_FILE_COLUMN, DeadLetterQueue
from millrace.streaming.runs import StreamRun
from millrace.tables import Table

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_LINE_COLUMNS = ["file_path", "file_time", "split_start", "text"]


@dataclass(frozen=True)
class ChangeFileSource:
    """A directory tree of ``json`` or ``avro`` CDC files. Files before ``start_time`` are skipped.

    New files are discovered by listing the tree, or via ``notifications`` if it is too large to
    list. If copying has changed their modification times, set ``file_times`` to a table with the
    original ``file_time`` of each ``file_path``.
    """

    folder: str
    file_format: str = "json"
    start_time: datetime | None = None
    notifications: Notifications | None = None
    file_times: Table | None = None

    def __post_init__(self) -> None:
        validate_choice("the change file format", self.file_format, ["json", "avro"])

    def arrivals(
        self,
        spark: SparkSession,
        run: StreamRun,
        retry_queue: DeadLetterQueue | None = None,
    ) -> DataFrame:
        """Return the job's input stream. Pass each of its micro-batches to ``envelopes``."""
        if self._streams_lines:
            stream = _decode_lines(
                self._since_start(watch_files(spark, self.folder, run))
            )
        else:
            stream = self._file_names(spark, run).withColumns(
                {
                    "split_start": F.lit(0).cast("long"),
                    "text": F.lit(None).cast("string"),
                }
            )
        if retry_queue is None:
            return with_failure_column(stream.select(_LINE_COLUMNS))
        return union_inputs(
            stream.select(_LINE_COLUMNS),
            retry_queue.replay(spark, run).select(
                *_LINE_COLUMNS, "failure", QUEUE_FILE_COLUMN
            ),
        )

    def envelopes(self, batch_df: DataFrame) -> DataFrame:
        """Return each change as JSON in ``text`` and ``original``, with file and ``position``."""
        records = batch_df.withColumn("position", read_position())
        if not self._streams_lines:
            is_file_ref = F.col("text").isNull()
            records = union_inputs(
                records.where(~is_file_ref), *self._read(batch_df.where(is_file_ref))
            )
        if self.file_times:
            original_times = self.file_times.read(batch_df.sparkSession).select(
                "file_path", F.col("file_time").alias("_known")
            )
            records = records.join(
                broadcast_if_small(original_times), "file_path", "left"
            )
            if self.start_time:
                records = records.where(~is_true(F.col("_known") < self.start_time))
            records = records.withColumn("file_time", F.coalesce("_known", "file_time"))
        return records.drop("_known").withColumn("original", F.col("text"))

    @property
    def _streams_lines(self) -> bool:
        """Whether to stream lines rather than paths. Avro needs paths as schemas vary by table."""
        return self.file_format == "json" and self.notifications is None

    def _since_start(self, rows: DataFrame) -> DataFrame:
        if self.start_time is None or self.file_times:
            return rows
        return rows.where(F.col("file_time") >= self.start_time)

    def _file_names(self, spark: SparkSession, run: StreamRun) -> DataFrame:
        if self.notifications:
            file_events = self.notifications.announced_files(spark, run)
            return file_events.withColumnRenamed("publish_time", "file_time")
        file_pattern = FilePattern.parse(self.folder)
        reader = run.reader(spark).format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return self._since_start(
            watch_matching(spark, reader, file_pattern, run).drop("record")
        )

    def _read(self, file_refs: DataFrame) -> list[DataFrame]:
        """Read changes from the given files, with one failed record per missing or corrupt file."""
        root = FilePattern.parse(self.folder).root
        checked_refs = repartition_across_cores(file_refs).withColumn(
            "found", file_exists(root, F.col("file_path"))
        )
        files = fail_when(
            checked_refs, "read", F.when(~F.col("found"), "there is no such file")
        )
        if self.file_format == "avro":
            readable, unreadable = split(materialize(inspect_avro_files(files, root)))
            scans = _scan_avro_envelopes(readable, root)
        else:
            readable, unreadable = split(materialize(files))
            scans = [_decode_lines(read_listed_text(readable, root))]
        failures = unreadable.select(file_refs.columns).withColumn(
            "text", F.col("file_path")
        )
        return [
            failures,
            *[
                self._since_start(scan).withColumn("position", read_position())
                for scan in scans
            ],
        ]


def _decode_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("text", decode_utf8_lossy(F.col("line"))).drop("line")


def _scan_avro_envelopes(files: DataFrame, root: str) -> list[DataFrame]:
    spark, scans = files.sparkSession, []
    for (writer_schema,), paths in iter_scan_groups(files, "writer_schema"):
        schema = json.loads(writer_schema)
        schema["fields"] = [
            field for field in schema["fields"] if field["name"] in ENVELOPE_FIELDS
        ]
        avro_df = scan_files(spark, avro_reader(spark, schema), root, paths)
        scans.append(envelopes_to_json(avro_df.select("*", "record.*").drop("record")))
    return scans
