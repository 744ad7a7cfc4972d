"""Streaming query execution and micro-batch identifiers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from threading import Thread
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from millrace import storage
from millrace.session import passing_results

FILE_POLL_INTERVAL = "10 seconds"
MERGE_INTERVAL = "5 minutes"

Handler = Callable[[DataFrame, "Batch"], object]


@dataclass(frozen=True)
class Batch:
    """A micro-batch identifier, used for idempotent writes.

    Spark replays the same batch after a failure. Every sink records the batches it has committed
    and skips them on replay, which gives a stream with multiple outputs exactly-once semantics.
    """

    stream: str
    number: int

    @property
    def token(self) -> str:
        return f"{self.stream}-{self.number}"

    def part(self, name: str) -> Batch:
        """Return an identifier for one of several writes that a batch makes to the same sink."""
        return Batch(f"{self.stream}-{quote(name, safe='')}", self.number)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings for a streaming query.

    With ``once``, the job processes all available data and returns; a later run with the same
    ``checkpoint`` resumes from there. Otherwise it runs until it is stopped.
    ``max_files`` limits the number of files per micro-batch.
    """

    checkpoint: str
    once: bool = False
    max_files: int | None = None
    chore_seconds: float = 10
    _chores: list[Callable[[], object]] = field(
        default_factory=list, init=False, compare=False
    )

    def repeat(self, task: Callable[[], object]) -> None:
        """Run ``task`` now, then every ``chore_seconds`` alongside the next stream started."""
        task()
        self._chores.append(task)

    def reader(self, spark: SparkSession) -> DataStreamReader:
        # Raise maxFileAge so that files copied in with an old modification time are not skipped.
        reader = spark.readStream.option("maxFileAge", "36500d")
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )

    def start(
        self,
        stream: DataFrame,
        handle: Handler,
        interval: str = "0 seconds",
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Call ``handle`` for each micro-batch, at most once per ``interval``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = storage.read_json(storage.join(self.checkpoint, "metadata"))[
                "id"
            ]
            with passing_results(batch_df.sparkSession):
                handle(batch_df, Batch(query_id, batch_id))

        background_tasks = self._chores.copy()
        self._chores.clear()
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(process_batch)
        )
        if self.once:
            query = writer.trigger(availableNow=True).start()
            query.awaitTermination()
            return query
        query = writer.trigger(processingTime=interval).start()
        if background_tasks:
            run_tasks = partial(
                self._do_chores, stream.sparkSession, query, background_tasks
            )
            Thread(target=run_tasks, daemon=True).start()
        return query

    def _do_chores(
        self,
        spark: SparkSession,
        query: StreamingQuery,
        background_tasks: list[Callable],
    ) -> None:
        """Run background tasks periodically until the query terminates.

        A task failure stops the query, which would otherwise silently miss input.
        """
        try:
            while not query.awaitTermination(self.chore_seconds):
                with passing_results(spark):
                    for task in background_tasks:
                        task()
        finally:
            query.stop()
