"""Jobs that export data to search indexes and log collectors.

The jobs only prepare requests, as bulk files or rows in an outbox table. A separate process sends
them and handles credentials and rate limiting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.binary import decode_utf8_lossy
from millrace.functions.columns import columns
from millrace.functions.csv_text import Dialect
from millrace.functions.times import format_iso_timestamp
from millrace.operators.csv_records import csv_to_json, parse_header
from millrace.operators.dead_letters import dead_letter_messages, dead_letter_rows
from millrace.operators.failures import (
    fail_when,
    parse_objects,
    split_once,
    stop_on_failure,
)
from millrace.operators.frames import broadcast_if_small, union_inputs
from millrace.operators.logs import (
    batch_events,
    enrich_log_metadata,
    log_index_name,
    to_log_event,
)
from millrace.operators.merges import ChangeOrder
from millrace.operators.messages import message_to_document, wrap_message
from millrace.operators.rows import row_json
from millrace.operators.transforms import Transform, apply_failsafe_udf
from millrace.schemas import Schema, load_schema
from millrace.sinks.bulk_index import (
    BulkFileTarget,
    build_bulk_action,
    write_bulk_index,
)
from millrace.sinks.messages import publish_messages
from millrace.sources.csv import read_csv_lines, read_headers
from millrace.sources.messages import Topic, read_messages_repartitioned
from millrace.sources.tables import Source, read_table
from millrace.streaming.runs import Batch, StreamRun
from millrace.tables import Table

_OUTBOX_SCHEMA = "batch_id string, sender int, batch_size int, message_ids array<string>, body string"


def messages_to_log_events(
    spark: SparkSession,
    topic: Topic,
    outbox: Table,
    dead_letters: Topic,
    run: StreamRun,
    envelope: bool = False,
    transform: Transform | None = None,
    read_metadata: bool = True,
    batch_size: int = 100,
    senders: int = 8,
    flush_interval: str = "2 seconds",
) -> StreamingQuery:
    """Convert messages to log collector events and append one request body per batch to the outbox.

    If ``envelope`` is true, the event is the full message (see ``wrap_message``). If
    ``read_metadata`` is false, payloads are not parsed. Partial batches are flushed every interval.
    """
    messages = read_messages_repartitioned(spark, topic, run)
    text_df = (
        wrap_message(messages)
        if envelope
        else messages.withColumn("text", decode_utf8_lossy(F.col("payload")))
    )
    records = apply_failsafe_udf(text_df, transform)
    if read_metadata:
        events = to_log_event(records)
    else:
        events = records.withColumn(
            "text", F.to_json(F.struct(F.col("text").alias("event")))
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with split_once(batch_df) as (valid_df, failed_df):
            outbox.append(
                batch_events(valid_df, batch_size, senders, batch.token), batch
            )
            publish_messages(
                dead_letter_messages(failed_df, F.col("payload")), dead_letters, batch
            )

    outbox.create(StructType.fromDDL(_OUTBOX_SCHEMA))
    return run.start(events, write_batch, flush_interval)


def messages_to_search_index(
    spark: SparkSession,
    topic: Topic,
    target: BulkFileTarget,
    dead_letters: Topic,
    run: StreamRun,
    dataset: str,
    namespace: str = "default",
    clock: str | None = None,
    transform: Transform | None = None,
) -> StreamingQuery:
    """Index log messages with their attributes.

    Missing timestamps default to ``clock`` if set, otherwise to the current time.
    """
    documents = message_to_document(read_messages_repartitioned(spark, topic, run))
    if transform is not None:
        documents = parse_objects(apply_failsafe_udf(documents, transform))
    default_timestamp = (
        F.lit(clock) if clock else format_iso_timestamp(F.current_timestamp())
    )
    enriched_df = enrich_log_metadata(documents, dataset, namespace, default_timestamp)
    action = build_bulk_action(
        F.col("text"), F.lit(log_index_name(dataset, namespace)), F.col("message_id")
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with split_once(batch_df) as (valid_df, failed_df):
            write_bulk_index(valid_df.select("text"), target, batch)
            publish_messages(
                dead_letter_messages(failed_df, F.col("payload"), wrap=True),
                dead_letters,
                batch,
            )

    return run.start(enriched_df.withColumn("text", action), write_batch)


def csv_to_search_index(
    spark: SparkSession,
    pattern: str,
    index: str,
    target: BulkFileTarget,
    dead_letters: Table,
    dialect: Dialect | str = Dialect(),
    header: str | None = None,
    schema: Schema | None = None,
    transform: Transform | None = None,
) -> None:
    """Index CSV records as documents, using the transform, schema or header in order of precedence.

    All files must match ``header``, which defaults to the most common one. A file with a different
    header is rejected entirely and reported in the dead-letter table with the step 'header'.
    """
    dialect = Dialect.of(dialect)
    lines = read_csv_lines(spark, pattern, dialect)
    column_names = None
    header_failures = []
    if dialect.header:
        headers = read_headers(spark, pattern, dialect.encoding).checkpoint()
        if header is None:
            header = headers.agg(F.mode("header", deterministic=True)).first()[0] or ""
        column_names = parse_header(spark, header, dialect)
        rejected_files = headers.where(F.col("header") != header).withColumnRenamed(
            "header", "line"
        )
        header_failures.append(
            fail_when(rejected_files, "header", F.lit(f"the header is not {header}"))
        )
        lines = lines.join(
            broadcast_if_small(rejected_files.select("file_path")),
            "file_path",
            "left_anti",
        )

    documents = csv_to_json(
        lines, dialect, transform, schema and load_schema(schema), column_names
    )
    if transform is not None:
        documents = parse_objects(documents)
    with split_once(documents) as (valid_df, failed_df):
        write_bulk_index(
            valid_df.select(build_bulk_action(F.col("text"), F.lit(index))), target
        )
        failures = union_inputs(failed_df, *header_failures)
        dead_letters.append(
            dead_letter_rows(
                failures, F.col("line"), F.current_timestamp(), ["file_path"]
            )
        )


def table_to_search_index(
    spark: SparkSession,
    source: Source,
    index_expr: str,
    target: BulkFileTarget,
    id_expr: str | None = None,
    fields: Sequence[str] = (),
    transform: Transform | None = None,
) -> None:
    """Index rows as documents containing ``fields``.

    ``index_expr`` and ``id_expr`` are SQL expressions evaluated for each row.
    """
    rows = read_table(spark, source)
    documents = rows.select(
        row_json(fields or rows.columns).alias("text"),
        F.expr(index_expr).alias("index"),
        F.expr(id_expr or "NULL").cast("string").alias("id"),
    )
    action = build_bulk_action(F.col("text"), F.col("index"), F.col("id"))
    if transform is not None:
        documents = stop_on_failure(
            parse_objects(apply_failsafe_udf(documents, transform))
        )
    write_bulk_index(documents.select(action), target)


def changes_to_search_actions(
    spark: SparkSession,
    changelog: Source,
    order: ChangeOrder,
    fields: Sequence[str],
    index: str,
    target: BulkFileTarget,
) -> None:
    """Sync an index with a changelog by writing one partial update or delete per key."""
    action = build_bulk_action(
        row_json(fields),
        F.lit(index),
        F.concat_ws("|", *columns(order.keys)),
        partial_update=True,
        is_delete=order.is_delete(),
    )
    write_bulk_index(order.winners(read_table(spark, changelog)).select(action), target)
