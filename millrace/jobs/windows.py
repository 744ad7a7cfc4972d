"""Streaming jobs that archive or count records in tumbling windows.

Archiving is stateless. A record's output folder is derived from its timestamp, so late data simply
adds a file to an earlier window's folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.arguments import validate_choice
from millrace.functions.binary import decode_utf8_lossy
from millrace.operators.frames import cached, union_inputs
from millrace.operators.messages import log_record_attributes, to_archive_record
from millrace.session import configure
from millrace.sinks.files import WindowedFileSink
from millrace.sources.messages import KeyedLog, Topic, read_keyed_log, read_messages
from millrace.streaming.event_time import count_per_window
from millrace.streaming.runs import Batch, StreamRun
from millrace.tables import Table


def _start_archive_stream(
    stream: DataFrame,
    payload: Column,
    attributes: Column,
    timestamp: Column,
    target: WindowedFileSink,
    run: StreamRun,
) -> StreamingQuery:
    validate_choice(
        "the archive format", target.file_format, ["text", "avro", "parquet"]
    )
    if target.file_format == "text":
        record_columns = [
            F.coalesce(decode_utf8_lossy(payload), F.lit("")).alias("line")
        ]
    else:
        record_columns = to_archive_record(payload, attributes, timestamp)
    return run.start(
        stream.select(*record_columns, target.folder(timestamp)),
        target.write,
        target.interval,
    )


def messages_to_windowed_files(
    spark: SparkSession,
    topics: Sequence[Topic],
    target: WindowedFileSink,
    run: StreamRun,
) -> StreamingQuery:
    """Archive messages by publish time, as text lines or as full Avro or Parquet records."""
    if not topics:
        raise ValueError("name at least one topic")
    messages = union_inputs(*[read_messages(spark, topic, run) for topic in topics])
    return _start_archive_stream(
        messages,
        F.col("payload"),
        F.col("attributes"),
        F.col("publish_time"),
        target,
        run,
    )


def keyed_log_to_windowed_files(
    spark: SparkSession, log: KeyedLog, target: WindowedFileSink, run: StreamRun
) -> StreamingQuery:
    """Archive log records by append time: values as text, or keys and values as Avro or Parquet."""
    records = read_keyed_log(spark, log, run)
    return _start_archive_stream(
        records,
        F.col("record_value"),
        log_record_attributes(),
        F.col("append_time"),
        target,
        run,
    )


def count_log_windows(
    spark: SparkSession,
    log: KeyedLog,
    table: Table,
    run: StreamRun,
    policy: str = "record",
    window: str = "5 minutes",
    max_delay: str = "10 minutes",
    state_partitions: int = 4,
) -> StreamingQuery:
    """Upsert the latest record count for each topic and event-time window into a table.

    Counts are partially aggregated before the shuffle, so a few state partitions are enough for
    any number of records.
    """
    session = configure(spark.newSession())
    session.conf.set("spark.sql.shuffle.partitions", state_partitions)
    counts = count_per_window(
        read_keyed_log(session, log, run), policy, window, max_delay
    )
    target = table.keyed(["topic", "window_end"])
    target.create(counts.schema)

    def upsert_counts(batch_df: DataFrame, _: Batch) -> None:
        with cached(batch_df) as updated_counts:
            target.upsert(updated_counts)

    return run.start(counts, upsert_counts, output_mode="update")
