"""A replayable dead-letter queue, stored as JSON lines in one folder per minute."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import storage
from millrace.functions import json_text
from millrace.functions.binary import decode_utf8_lossy
from millrace.functions.times import format_folder_template, window_end
from millrace.operators.dead_letters import (
    format_dlq_line,
    replay_dlq_lines,
    route_dlq_records,
    to_embedded_json,
)
from millrace.operators.failures import fail_when
from millrace.operators.frames import broadcast_if_small, cached, local_frame
from millrace.sinks.files import write_to_folders
from millrace.sources.inputs import StagedFiles
from millrace.sources.listing import list_files
from millrace.sources.patterns import FilePattern
from millrace.sources.text import as_lines, read_text
from millrace.streaming.runs import Batch, Handler, StreamRun
from millrace.tables import Table

QUEUE_FILE_COLUMN = "_queue_file"
_FILE_COLUMNS = ["file_path", "file_time"]

PERMANENT_FAILURE_MESSAGE = (
    "the retry limit is reached, or the record cannot be retried"
)


@dataclass(frozen=True)
class DeadLetterQueue:
    """A queue that stores retryable records in ``retry/`` and permanent failures in ``severe/``.

    Set ``max_retries`` to 0 for unlimited retries.
    """

    location: str
    max_retries: int = 5

    @property
    def consumed(self) -> Table:
        """The ``file_path`` and ``file_time`` of queue files with records persisted downstream."""
        return Table(storage.join(self.location, "consumed"))

    def lines(
        self, spark: SparkSession, route: str = "retry", run: StreamRun | None = None
    ) -> DataFrame:
        """Read the lines of a route's fully written, unconsumed files.

        If ``run`` is given, return a stream whose batch handler must be wrapped with ``consuming``.
        Spark never rereads a path, so the stream reads staged copies named by path and
        modification time.
        """
        folder = storage.make_folder(storage.join(self.location, route))
        is_complete = ~F.concat(F.lit("/"), "file_path").contains("/tmp/.temp")
        if run is None:
            lines = read_text(spark, folder).where(is_complete)
            if route == "retry" and self.consumed.exists():
                lines = lines.join(
                    self.consumed.read(spark), _FILE_COLUMNS, "left_anti"
                )
            return lines

        pattern = FilePattern(folder, "**")
        staged = StagedFiles.for_stream(run, pattern)

        def stage_new_files() -> None:
            staged.add(
                list_files(spark, pattern).where(is_complete),
                folder,
                again_if_modified=True,
            )

        run.repeat(stage_new_files)
        lines = as_lines(staged.scan(run.reader(spark).format("text")))
        return lines.withColumn(QUEUE_FILE_COLUMN, F.struct(*_FILE_COLUMNS))

    def consuming(self, handler: Handler) -> Handler:
        """Wrap a handler to skip queue files consumed by any job and mark the rest as consumed."""

        def handle_unconsumed(rows: DataFrame, batch: Batch) -> None:
            if not storage.list_folder(storage.join(self.location, "retry")):
                handler(rows.drop(QUEUE_FILE_COLUMN), batch)
                return
            with cached(rows.select(QUEUE_FILE_COLUMN).dropna().distinct()) as files:
                has_replays = not files.isEmpty()
                if has_replays and self.consumed.exists():
                    consumed_files = self.consumed.read(rows.sparkSession)
                    skipped = files.intersect(
                        consumed_files.select(F.struct(*_FILE_COLUMNS))
                    )
                    rows = rows.join(
                        broadcast_if_small(skipped), QUEUE_FILE_COLUMN, "left_anti"
                    )
                handler(rows.drop(QUEUE_FILE_COLUMN), batch)
                if has_replays:
                    self.consumed.append(files.select(f"{QUEUE_FILE_COLUMN}.*"), batch)

        return handle_unconsumed

    def mark_consumed(
        self, spark: SparkSession, paths: Sequence[str], batch: Batch
    ) -> None:
        """Mark files that a job has read directly from ``retry/`` as consumed."""
        if paths:
            mtimes = [
                storage.modified_millis(storage.join(self.location, "retry", p))
                for p in paths
            ]
            files = local_frame(
                spark, zip(paths, mtimes, strict=True), "file_path string, millis long"
            )
            entries = files.select(
                "file_path", F.timestamp_millis("millis").alias("file_time")
            )
            self.consumed.append(entries, batch)

    def replay(self, spark: SparkSession, run: StreamRun | None = None) -> DataFrame:
        """Read pending lines with their record as ``text``, marking non-retryable ones failed."""
        routed = route_dlq_records(
            replay_dlq_lines(self.lines(spark, run=run)), self.max_retries
        )
        flagged = fail_when(
            routed,
            "replay",
            F.when(F.col("route") == "severe", PERMANENT_FAILURE_MESSAGE),
        )
        return flagged.withColumnRenamed("record", "text").drop("route")

    def add(
        self,
        failed_records: DataFrame,
        payload: Column,
        batch: Batch | None = None,
        timestamp: Column | None = None,
        permanent: Column | bool = False,
        **metadata: Column,
    ) -> None:
        """Enqueue failed records, routing ``permanent`` and non-retryable ones to ``severe/``.

        The ``metadata`` values are added to each line as extra JSON fields.
        """
        is_severe = (F.col("failure.step") == "replay") | permanent
        extra_fields = {
            name: json_text.encode(value) for name, value in metadata.items()
        }
        line = format_dlq_line(
            to_embedded_json(decode_utf8_lossy(payload)),
            to_embedded_json(F.col("failure.error")),
            **extra_fields,
        )
        self.write_lines(
            failed_records,
            line,
            F.when(is_severe, "severe").otherwise("retry"),
            batch,
            timestamp,
        )

    def give_up(self, replayed: DataFrame, batch: Batch) -> None:
        """Write unwrapped queue lines to ``severe/`` with their source file and line number."""
        record = F.col("record")
        line = format_dlq_line(
            F.when(F.col("retry_count").isNull(), json_text.quote(record)).otherwise(
                record
            ),
            json_text.quote(F.lit(PERMANENT_FAILURE_MESSAGE)),
            found_at=F.to_json(F.struct("file_path", "line_no")),
        )
        self.write_lines(replayed, line, F.lit("severe"), batch)

    def write_lines(
        self,
        rows: DataFrame,
        line: Column,
        route: Column,
        batch: Batch | None = None,
        timestamp: Column | None = None,
    ) -> None:
        minute = format_folder_template(
            window_end(F.current_timestamp() if timestamp is None else timestamp, "1m")
        )
        entries = rows.select(
            line.alias("line"), F.concat_ws("/", route, minute).alias("folder")
        )
        write_to_folders(entries, self.location, "text", batch=batch)
