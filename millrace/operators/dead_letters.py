"""Dead-letter formats for failed records: error table rows, messages and replayable DLQ lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import json_text, json_values
from millrace.functions.binary import decode_utf8_lossy
from millrace.operators.failures import parse_objects
from millrace.operators.frames import evaluate_once

ERROR_TABLE_SUFFIX = "_error_records"
RETRY_COUNT = "_metadata_retry_count"
LAST_ERROR = "_metadata_error"


def _attributes(records: DataFrame) -> Column:
    return json_text.map_or_empty(
        F.col("attributes") if "attributes" in records.columns else F.lit(None)
    )


def dead_letter_columns(
    records: DataFrame, payload: Column, timestamp: Column
) -> list[Column]:
    return [
        timestamp.alias("timestamp"),
        decode_utf8_lossy(payload).alias("payloadString"),
        payload.cast("binary").alias("payloadBytes"),
        F.map_entries(_attributes(records)).alias("attributes"),
        F.col("failure.error").alias("errorMessage"),
        F.col("failure.trace").alias("stacktrace"),
        F.col("failure.step").alias("failedStep"),
    ]


def dead_letter_rows(
    failed_records: DataFrame,
    payload: Column,
    timestamp: Column,
    source_columns: Sequence[str] = (),
) -> DataFrame:
    """Build error table rows with the original ``payload``, its timestamp and ``source_columns``."""
    return failed_records.select(
        *dead_letter_columns(failed_records, payload, timestamp), *source_columns
    )


def dead_letter_messages(
    failed_records: DataFrame,
    payload: Column,
    error_key: str = "error",
    wrap: bool = False,
) -> DataFrame:
    """Build messages with ``payload``, its original attributes and an added error attribute.

    With ``wrap``, the message body is a JSON object holding the payload, error and stack trace.
    """
    if wrap:
        details = F.struct(
            decode_utf8_lossy(payload).alias("payload"),
            F.col("failure.error").alias("errorMessage"),
            F.col("failure.trace").alias("stacktrace"),
        )
        payload = F.to_json(details, {"ignoreNullFields": "false"})
    error_attribute = F.create_map(F.lit(error_key), "failure.error")
    return failed_records.select(
        F.coalesce(payload.cast("binary"), F.lit(b"")).alias("payload"),
        F.map_concat(_attributes(failed_records), error_attribute).alias("attributes"),
        *[
            name
            for name in ("message_id", "ordering_key")
            if name in failed_records.columns
        ],
    )


def to_embedded_json(text: Column) -> Column:
    """Return ``text`` as single-line JSON: compacted if it is valid JSON, otherwise quoted."""
    return F.when(
        json_values.parse(text).isNotNull(), json_text.compact(text)
    ).otherwise(json_text.quote(text))


def format_dlq_line(message: Column, error: Column, **more: Column) -> Column:
    """Format a dead-letter queue line. All arguments must already be JSON-encoded."""
    return json_text.object_from_columns(
        {"message": message, "error_message": error, **more}
    )


def replay_dlq_lines(lines: DataFrame) -> DataFrame:
    """Unwrap DLQ lines into ``record`` and increment ``retry_count``.

    The retry count and the line's error are also added to the record. A line whose message is not
    a JSON object cannot be retried: its record is the raw line and its retry count is null.
    """
    entries = parse_objects(lines.withColumn("text", F.col("line")))
    message = json_values.member(F.col("json"), "message")
    previous_retries = F.coalesce(json_values.integer(message, RETRY_COUNT), F.lit(0))
    retry_count = F.when(
        json_values.is_object(message), F.try_add(previous_retries, F.lit(1))
    )
    error = F.when(
        json_values.is_object(message), json_text.member(F.col("line"), "error_message")
    )
    retry_metadata = json_text.object_from_columns(
        {
            LAST_ERROR: F.coalesce(error, F.lit("null")),
            RETRY_COUNT: retry_count.cast("string"),
        }
    )
    unwrapped = evaluate_once(
        entries,
        retry_count=retry_count,
        _marks=retry_metadata,
        _message=F.when(
            json_values.is_object(message), json_text.member(F.col("line"), "message")
        ),
    )
    enriched_message = json_text.merge_objects(F.col("_message"), F.col("_marks"))
    record = F.when(F.col("retry_count").isNull(), F.col("line")).otherwise(
        enriched_message
    )
    return unwrapped.select(*lines.columns, "retry_count", record.alias("record"))


def route_dlq_records(replayed: DataFrame, max_retries: int) -> DataFrame:
    """Add ``route``: 'retry' up to ``max_retries`` (0 means unlimited), otherwise 'severe'."""
    if max_retries < 0:
        raise ValueError("the retry limit must not be negative")
    retry_count = F.col("retry_count")
    is_retryable = (
        retry_count <= max_retries if max_retries else retry_count.isNotNull()
    )
    return replayed.withColumn(
        "route", F.when(is_retryable, "retry").otherwise("severe")
    )
