"""Jobs that dead-letter and retry failed records."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions import json_text
from millrace.functions.binary import try_decode_utf8, decode_utf8_lossy
from millrace.operators.dead_letters import (
    RETRY_COUNT,
    dead_letter_messages,
    dead_letter_rows,
    format_dlq_line,
    replay_dlq_lines,
    route_dlq_records,
)
from millrace.operators.failures import fail_when, parse_objects, split
from millrace.operators.frames import cached
from millrace.operators.parents import compute_retry_counts
from millrace.operators.rows import row_json
from millrace.sinks.messages import publish_messages
from millrace.sources.messages import Topic, read_messages_repartitioned
from millrace.sources.tables import Source, read_table
from millrace.sources.text import add_line_numbers
from millrace.streaming.dead_letter_queue import DeadLetterQueue
from millrace.streaming.runs import Batch, StreamRun
from millrace.tables import Table

Check = Callable[[Column], Column]


def _get_failed_messages(messages: DataFrame, text: Column, check: Check) -> DataFrame:
    parsed_df = parse_objects(messages.withColumn("text", text))
    return split(fail_when(parsed_df, "validate", check(F.col("json")))).bad.drop(
        "json", "text"
    )


def dead_letter_table(
    spark: SparkSession, topic: Topic, check: Check, errors: Table, dead_letters: Topic
) -> None:
    """Copy stored messages that fail validation to an error table and a dead-letter topic.

    A message fails if it is not a JSON object or ``check`` returns an error for the parsed object.
    """
    payload = F.col("payload")
    with cached(
        _get_failed_messages(
            read_messages_repartitioned(spark, topic), try_decode_utf8(payload), check
        )
    ) as failed_df:
        errors.append(
            dead_letter_rows(failed_df, payload, F.col("publish_time"), ["message_id"])
        )
        publish_messages(dead_letter_messages(failed_df, payload), dead_letters)


def queue_failed_messages(
    spark: SparkSession,
    topic: Topic,
    check: Check,
    queue: DeadLetterQueue,
    run: StreamRun,
) -> StreamingQuery:
    """Write failed messages (see ``dead_letter_table``) to the DLQ, partitioned by publish minute."""
    payload = F.col("payload")
    failed_df = _get_failed_messages(
        read_messages_repartitioned(spark, topic, run),
        decode_utf8_lossy(payload),
        check,
    )
    return run.start(
        failed_df,
        lambda batch_df, batch: queue.add(
            batch_df, payload, batch, F.col("publish_time")
        ),
    )


def replay_dead_letters(
    spark: SparkSession,
    queue: DeadLetterQueue,
    ingest_topic: Topic,
    run: StreamRun,
    interval: str = "10 minutes",
) -> StreamingQuery:
    """Republish DLQ records to the ingest topic, or fail them permanently at the retry limit.

    A file is recorded in ``queue.consumed`` only after all its records are durably written. The
    job never reads it again. Deleting consumed files is left to the owner of the directory.
    """

    def replay_batch(lines: DataFrame, batch: Batch) -> None:
        with cached(
            route_dlq_records(
                replay_dlq_lines(add_line_numbers(lines)), queue.max_retries
            )
        ) as routed_df:
            lineage = F.create_map(
                F.lit("file_path"),
                "file_path",
                F.lit("line_no"),
                F.col("line_no").cast("string"),
            )
            retries = routed_df.where(F.col("route") == "retry")
            publish_messages(
                retries.select(
                    F.col("record").alias("payload"), lineage.alias("attributes")
                ),
                ingest_topic,
                batch,
            )
            queue.give_up(routed_df.where(F.col("route") == "severe"), batch)

    return run.start(
        queue.lines(spark, run=run), queue.consuming(replay_batch), interval
    )


def load_after_parents(
    spark: SparkSession,
    source: Source,
    key: str,
    parent_key: str,
    target: Table,
    queue: DeadLetterQueue,
) -> None:
    """Load a self-referencing table, retrying rows with a missing parent up to the retry limit.

    Rows record the attempt on which they loaded and are committed atomically, so readers never see
    a child without its parent. Orphans fail permanently, with a retry count of ``max_retries + 1``.
    """
    rows = read_table(spark, source)
    existing_rows = target.read(spark) if target.exists() else rows.limit(0)
    new_rows = rows.join(existing_rows, key, "left_anti")
    attempts = compute_retry_counts(
        new_rows, key, parent_key, existing_rows, queue.max_retries
    )
    with cached(
        attempts.withColumnRenamed("retry_count", RETRY_COUNT)
    ) as with_retry_count:
        target.append(with_retry_count.dropna(subset=RETRY_COUNT))
        orphans = with_retry_count.where(F.col(RETRY_COUNT).isNull()).fillna(
            {RETRY_COUNT: queue.max_retries + 1}
        )
        error = json_text.quote(
            F.lit(f"no loaded row has the {key} that {parent_key} names")
        )
        queue.write_lines(
            orphans, format_dlq_line(row_json(orphans.columns), error), F.lit("severe")
        )
