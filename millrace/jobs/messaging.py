"""Publish messages and forward them between topics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.binary import decode_utf8_lossy
from millrace.operators.dead_letters import dead_letter_messages
from millrace.operators.failures import decode_text, split_once
from millrace.operators.frames import union_inputs
from millrace.operators.messages import filter_by_attribute
from millrace.operators.transforms import Transform, apply_failsafe_udf
from millrace.sinks.keyed_log import append_records
from millrace.sinks.messages import publish_messages
from millrace.sources.messages import (
    KeyedLog,
    Topic,
    read_keyed_log,
    read_messages,
    read_keyed_log_repartitioned,
    replay_from,
)
from millrace.sources.text import read_text, watch_files
from millrace.streaming.runs import FILE_POLL_INTERVAL, Batch, StreamRun


def relay_messages(
    spark: SparkSession,
    source: Topic,
    target: Topic,
    run: StreamRun,
    filter_key: str | None = None,
    filter_value: str | None = None,
) -> StreamingQuery:
    """Forward messages, optionally filtering them with ``filter_by_attribute``.

    Message counts appear in the query progress as the observed metrics ``input`` and ``output``.
    """
    message_count = F.count("*").alias("messages")
    input_df = read_messages(spark, source, run).observe("input", message_count)
    output_df = filter_by_attribute(input_df, filter_key, filter_value).observe(
        "output", message_count
    )
    return run.start(
        output_df, lambda batch_df, batch: publish_messages(batch_df, target, batch)
    )


def keyed_log_to_messages(
    spark: SparkSession,
    log: KeyedLog,
    target: Topic,
    dead_letter_topic: Topic,
    run: StreamRun,
    transform: Transform | None = None,
) -> StreamingQuery:
    """Transform and publish log values, sending failed values unchanged to a dead-letter topic."""
    values_df = read_keyed_log_repartitioned(spark, log, run).select("record_value")
    records_df = apply_failsafe_udf(
        decode_text(values_df, F.col("record_value")), transform
    )

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        with split_once(batch_df) as (valid_df, invalid_df):
            publish_messages(
                valid_df.select(F.col("text").alias("payload")), target, batch
            )
            publish_messages(
                dead_letter_messages(invalid_df, F.col("record_value")),
                dead_letter_topic,
                batch,
            )

    return run.start(records_df, publish_batch)


def messages_to_keyed_log(
    spark: SparkSession,
    topics: Sequence[Topic],
    log_location: str,
    num_partitions: int,
    run: StreamRun,
) -> StreamingQuery:
    """Publish each message to the log topic of the same name, keyed by its ordering key.

    Records with the same key are ordered by micro-batch, then by publish time.
    """
    if num_partitions < 1 or not topics:
        raise ValueError("a log needs at least one topic and one partition")
    records_df = union_inputs(
        *[read_messages(spark, topic, run) for topic in topics]
    ).select(
        "topic",
        F.col("ordering_key").alias("record_key"),
        decode_utf8_lossy(F.col("payload")).alias("record_value"),
        F.col("publish_time").alias("time"),
    )
    return run.start(
        records_df,
        lambda batch_df, batch: append_records(
            batch_df, log_location, num_partitions, batch
        ),
    )


def replay_log(
    spark: SparkSession,
    log: KeyedLog,
    start_time: datetime,
    max_records: int | None = None,
) -> DataFrame:
    """Replay log topics from a timestamp, e.g. after an outage or for a backfill."""
    return replay_from(read_keyed_log(spark, log), start_time, max_records)


def _lines_to_messages(lines_df: DataFrame) -> DataFrame:
    return lines_df.select(decode_utf8_lossy(F.col("line")).alias("payload"))


def text_files_to_messages(spark: SparkSession, pattern: str, target: Topic) -> None:
    """Replay text files into a topic, publishing one message per line."""
    publish_messages(_lines_to_messages(read_text(spark, pattern)), target)


def text_file_stream_to_messages(
    spark: SparkSession,
    pattern: str,
    target: Topic,
    run: StreamRun,
    poll_interval: str = FILE_POLL_INTERVAL,
) -> StreamingQuery:
    """Poll for new text files and publish each file's lines once."""
    messages_df = _lines_to_messages(watch_files(spark, pattern, run))
    return run.start(
        messages_df,
        lambda batch_df, batch: publish_messages(batch_df, target, batch),
        poll_interval,
    )
