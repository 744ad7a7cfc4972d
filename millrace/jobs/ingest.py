"""Ingest messages, log records and files into tables without data loss.

Records that fail to load are written, with their original content and the error, to the
corresponding ``TABLE_error_records`` table or to a dead-letter topic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.codecs.protobuf import MessageType
from millrace.jobs.compression import decompress_files
from millrace.operators.dead_letters import dead_letter_messages
from millrace.operators.failures import count_outcomes, decode_text, split_once
from millrace.operators.frames import (
    broadcast_if_small,
    cached,
    materialize,
    local_frame,
    repartition_across_cores,
)
from millrace.operators.messages import decode_avro_messages, decode_proto_messages
from millrace.operators.rows import json_to_rows
from millrace.operators.transforms import Transform, apply_failsafe_udf
from millrace.schemas import Schema, load_schema
from millrace.session import create_work_folder
from millrace.sinks.loads import TableLoader, error_table
from millrace.sinks.messages import publish_messages
from millrace.sinks.tables import Dispositions, day_column, write_table
from millrace.sources.formats import AvroSchema, load_avro_schema
from millrace.sources.listing import file_exists
from millrace.sources.messages import (
    LOG_POSITION_COLUMNS,
    KeyedLog,
    Notifications,
    Topic,
    read_messages_repartitioned,
    read_messages,
    read_keyed_log_repartitioned,
)
from millrace.sources.text import (
    add_line_numbers,
    read_listed_text,
    read_text,
    watch_files,
)
from millrace.streaming.runs import FILE_POLL_INTERVAL, Batch, StreamRun
from millrace.tables import Table

_DECOMPRESSED_SUFFIX = ".txt"
_FEW_DAYS = 3


def _transform_and_parse(
    source_df: DataFrame,
    content_column: str,
    transform: Transform | None,
    schema: Schema,
) -> DataFrame:
    transformed_df = apply_failsafe_udf(
        decode_text(source_df, F.col(content_column)), transform
    )
    return json_to_rows(transformed_df, load_schema(schema)).drop("text")


def message_stream_to_table(
    spark: SparkSession,
    topic: Topic,
    schema: Schema,
    table: Table,
    run: StreamRun,
    transform: Transform | None = None,
    passthrough_columns: Sequence[str] = ("message_id",),
) -> StreamingQuery:
    """Transform each JSON message, validate it against the schema and append it to the table."""
    records_df = _transform_and_parse(
        read_messages_repartitioned(spark, topic, run), "payload", transform, schema
    )
    loader = TableLoader(
        table, F.col("payload"), F.col("publish_time"), passthrough_columns
    )
    return run.start(records_df, loader.prepare(records_df))


def messages_to_table(
    spark: SparkSession,
    topic: Topic,
    schema: Schema,
    table: Table,
    transform: Transform | None = None,
    passthrough_columns: Sequence[str] = ("message_id",),
) -> None:
    """Like ``message_stream_to_table``, as one batch over the messages stored so far."""
    records_df = _transform_and_parse(
        read_messages_repartitioned(spark, topic), "payload", transform, schema
    )
    TableLoader(table, F.col("payload"), F.col("publish_time"), passthrough_columns)(
        records_df
    )


def _build_log_loader(table: Table, passthrough_columns: Sequence[str]) -> TableLoader:
    raw_record = F.concat_ws(
        "", F.lit("key: "), "record_key", F.lit("value: "), "record_value"
    )
    return TableLoader(table, raw_record, F.col("append_time"), passthrough_columns)


def keyed_log_to_table(
    spark: SparkSession,
    log: KeyedLog,
    schema: Schema,
    table: Table,
    run: StreamRun,
    transform: Transform | None = None,
    passthrough_columns: Sequence[str] = tuple(LOG_POSITION_COLUMNS),
) -> StreamingQuery:
    """Stream JSON values from multiple log topics into one table."""
    records_df = _transform_and_parse(
        read_keyed_log_repartitioned(spark, log, run), "record_value", transform, schema
    )
    return run.start(
        records_df, _build_log_loader(table, passthrough_columns).prepare(records_df)
    )


def backfill_keyed_log(
    spark: SparkSession,
    log: KeyedLog,
    schema: Schema,
    table: Table,
    transform: Transform | None = None,
    passthrough_columns: Sequence[str] = tuple(LOG_POSITION_COLUMNS),
) -> DataFrame:
    """Backfill a table from a log in one batch and return outcome counts per topic.

    The counts are aggregated from the same checkpoint that the tables are written from, so unlike
    accumulators they cannot double-count retried tasks.
    """
    values_df = decode_text(
        read_keyed_log_repartitioned(spark, log), F.col("record_value")
    )
    transformed_df = apply_failsafe_udf(values_df, transform, keep_dropped=True)
    flagged_df = transformed_df.withColumn(
        "dropped", F.col("text").isNull() & F.col("failure").isNull()
    )
    records_df = json_to_rows(flagged_df, load_schema(schema)).drop("text").checkpoint()
    _build_log_loader(table, passthrough_columns)(records_df.where(~F.col("dropped")))
    topics_df = local_frame(
        spark, [(topic,) for topic in set(log.topics)], "topic string"
    )
    return topics_df.join(count_outcomes(records_df, "topic"), "topic", "full").fillna(
        0
    )


def text_files_to_table(
    spark: SparkSession,
    pattern: str,
    schema: Schema,
    table: Table,
    transform: Transform | None = None,
    strict: bool = False,
) -> None:
    """Load text files, parsing each line as JSON after applying the optional transform.

    If ``strict`` is set, an invalid line fails the job before anything is written.
    """
    records_df = _transform_and_parse(
        read_text(spark, pattern).select("line", "file_time"), "line", transform, schema
    )
    TableLoader(table, F.col("line"), F.col("file_time"), strict=strict)(records_df)


def text_file_stream_to_table(
    spark: SparkSession,
    pattern: str,
    schema: Schema,
    table: Table,
    run: StreamRun,
    transform: Transform | None = None,
    poll_interval: str = FILE_POLL_INTERVAL,
) -> StreamingQuery:
    """Poll for new text files and load each file's lines once."""
    lines_df = watch_files(spark, pattern, run).select("line", "file_time")
    records_df = _transform_and_parse(lines_df, "line", transform, schema)
    loader = TableLoader(table, F.col("line"), F.col("file_time"))
    return run.start(records_df, loader.prepare(records_df), poll_interval)


def compressed_files_to_table(
    spark: SparkSession, pattern: str, schema: Schema, table: Table, failure_file: str
) -> None:
    """Load compressed JSON Lines files. Corrupt files are reported and skipped entirely.

    Files are decompressed first, which also lets Spark read a large file in parallel.
    """
    staging_dir = create_work_folder(spark)
    decompress_files(
        spark, pattern, staging_dir, failure_file, suffix=_DECOMPRESSED_SUFFIX
    )
    source_path = F.left("file_path", F.length("file_path") - len(_DECOMPRESSED_SUFFIX))
    lines_df = read_text(spark, staging_dir, line_feeds_only=True).withColumn(
        "file_path", source_path
    )
    TableLoader(table, F.col("line"), F.col("file_time"), ["file_path"])(
        _transform_and_parse(lines_df, "line", None, schema)
    )


def _load_with_dead_letters(
    records_df: DataFrame,
    table: Table,
    dead_letter_topic: Topic,
    run: StreamRun,
    dispositions: Dispositions,
) -> StreamingQuery:
    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        with split_once(batch_df) as (valid_df, invalid_df):
            write_table(
                valid_df.select("message_id", "row.*"), table, dispositions, batch=batch
            )
            publish_messages(
                dead_letter_messages(invalid_df, F.col("payload")),
                dead_letter_topic,
                batch,
            )

    dispositions.prepare(table, records_df.select("message_id", "row.*").schema)
    return run.start(records_df, load_batch)


def avro_messages_to_table(
    spark: SparkSession,
    topic: Topic,
    schema: AvroSchema,
    table: Table,
    dead_letter_topic: Topic,
    run: StreamRun,
    dispositions: Dispositions = Dispositions(),
) -> StreamingQuery:
    """Decode binary Avro messages into a table whose columns match the Avro schema."""
    records_df = decode_avro_messages(
        read_messages_repartitioned(spark, topic, run), load_avro_schema(schema)
    )
    return _load_with_dead_letters(
        records_df, table, dead_letter_topic, run, dispositions
    )


def proto_messages_to_table(
    spark: SparkSession,
    topic: Topic,
    message_type: MessageType,
    table: Table,
    dead_letter_topic: Topic,
    run: StreamRun,
    transform: Transform | None = None,
    schema: Schema | None = None,
    dispositions: Dispositions = Dispositions(),
) -> StreamingQuery:
    """Decode protobuf messages into a table with a nested schema.

    The transform receives each message as JSON. Pass ``schema`` if its output schema differs from
    the message schema.
    """
    records_df = decode_proto_messages(
        read_messages_repartitioned(spark, topic, run), message_type
    )
    if transform is not None:
        transformed_df = apply_failsafe_udf(
            records_df.withColumn("text", F.to_json("row")), transform
        )
        records_df = json_to_rows(
            transformed_df, load_schema(schema or message_type.schema())
        )
    return _load_with_dead_letters(
        records_df, table, dead_letter_topic, run, dispositions
    )


def ingest_without_redeliveries(
    spark: SparkSession, topic: Topic, table: Table, run: StreamRun
) -> StreamingQuery:
    """Ingest each message once, deduplicating redeliveries no matter how late they arrive.

    The target table serves as the deduplication state. Redeliveries keep their publish time, so
    each batch is checked only against the IDs in its own date partitions and time range.
    """
    dedup_keys = ["topic", "message_id"]
    partition_column = day_column("publish_time")
    messages_df = read_messages(spark, topic, run).withColumn(
        partition_column, F.to_date("publish_time")
    )
    table.create(messages_df.schema, partition_column)

    def append_new_messages(batch_df: DataFrame, batch: Batch) -> None:
        publish_micros = F.unix_micros("publish_time")
        days, *time_range = batch_df.agg(
            F.collect_set(partition_column),
            F.min(publish_micros),
            F.max(publish_micros),
        ).first()
        in_time_range = F.col("publish_time").between(
            *[F.timestamp_micros(F.lit(bound)) for bound in time_range]
        )
        existing_df = table.read(batch_df.sparkSession).where(
            F.col(partition_column).isin(days) & in_time_range
        )
        new_df = batch_df.dropDuplicates(dedup_keys).join(
            existing_df, dedup_keys, "left_anti"
        )
        table.append(new_df, batch, clustered=len(days) <= _FEW_DAYS)

    return run.start(messages_df, append_new_messages)


def notified_files_to_table(
    spark: SparkSession,
    notifications: Notifications,
    bucket_root: str,
    table: Table,
    run: StreamRun,
) -> StreamingQuery:
    """Append the lines of each file referenced by a notification.

    Paths are resolved against ``bucket_root`` without any directory listing. Notifications for
    missing files go to the error table.
    """
    files_df = notifications.announced_files(spark, run).drop("publish_time")
    table.create(
        files_df.schema.toNullable().add("line_no", "long").add("line", "string")
    )
    error_table(table).create(files_df.schema)

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        checked_df = materialize(
            repartition_across_cores(batch_df).withColumn(
                "found", file_exists(bucket_root, F.col("file_path"))
            )
        )
        found_df = checked_df.where("found").drop("found")
        with cached(read_listed_text(found_df, bucket_root)) as lines_df:
            numbered_df = add_line_numbers(lines_df).select(
                "file_path", "line_no", "line"
            )
            table.append(
                numbered_df.join(broadcast_if_small(found_df), "file_path"), batch
            )
        error_table(table).append(
            checked_df.where(~F.col("found")).drop("found"), batch
        )

    return run.start(files_df, load_batch)
