"""Filter, decode and reshape messages."""

from __future__ import annotations

import io

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.codecs.avro import avro_type
from millrace.codecs.protobuf import MessageType
from millrace.functions import json_text
from millrace.functions.binary import decode_utf8_lossy
from millrace.functions.columns import full_match
from millrace.operators.failures import decode_text, parse_objects
from millrace.operators.frames import local_frame
from millrace.operators.transforms import apply_with_error_capture


def attribute_pairs(attributes: Column) -> Column:
    """Return sorted ``name=value`` strings, which unlike maps can be compared and grouped."""
    entries = F.map_entries(json_text.map_or_empty(attributes))
    return F.sort_array(
        F.transform(
            entries,
            lambda entry: F.array_join(F.array(entry["key"], entry["value"]), "=", ""),
        )
    )


def filter_by_attribute(
    messages: DataFrame, key: str | None = None, pattern: str | None = None
) -> DataFrame:
    """Keep messages whose ``key`` attribute fully matches ``pattern``.

    Without a pattern, keep messages that lack the attribute. Without a key, keep all messages.
    """
    if key is None:
        return messages
    value = F.col("attributes")[key]
    if pattern is None:
        return messages.where(value.isNull())
    regex_check_df = local_frame(messages.sparkSession, [("",)], "text string")
    try:
        regex_check_df.where(F.col("text").rlike(pattern)).first()
    except PySparkException as error:
        raise ValueError(f"{pattern!r} is not a regular expression") from error
    return messages.where(full_match(value, pattern))


def message_to_document(messages: DataFrame) -> DataFrame:
    """Set ``text`` to the JSON payload merged with the attributes, which take precedence.

    An empty payload is treated as an empty object.
    """
    payload = F.when(F.length("payload") > 0, F.col("payload")).otherwise(F.lit(b"{}"))
    attributes = json_text.map_or_empty(F.col("attributes"))
    attributes_json = F.to_json(
        F.map_filter(attributes, lambda _, value: value.isNotNull())
    )
    parsed_df = parse_objects(decode_text(messages, payload)).withColumn(
        "_given", attributes_json
    )
    merged_json = F.when(
        F.col("failure").isNull(),
        json_text.merge_objects(F.col("text"), F.col("_given")),
    )
    return parsed_df.withColumn("text", merged_json).drop("json", "_given")


def wrap_message(messages: DataFrame) -> DataFrame:
    """Set ``text`` to a JSON envelope of ``data``, ``attributes`` and ``messageId``.

    ``data`` holds JSON object payloads as is, and any other payload as a JSON string.
    """
    parsed_df = parse_objects(
        messages.withColumn("text", decode_utf8_lossy(F.col("payload")))
    )
    text = F.col("text")
    envelope = json_text.object_from_columns(
        {
            "data": F.when(F.col("failure").isNull(), text).otherwise(
                json_text.quote(text)
            ),
            "attributes": F.to_json(json_text.map_or_empty(F.col("attributes"))),
            "messageId": json_text.quote(F.col("message_id")),
        }
    )
    return parsed_df.withColumn("text", envelope).drop("json", "failure")


def to_archive_record(
    message: Column, attributes: Column, timestamp: Column
) -> list[Column]:
    """Return the archive columns: ``message``, ``attributes`` and ``timestamp`` (epoch millis)."""
    return [
        message.alias("message"),
        json_text.map_or_empty(attributes).alias("attributes"),
        F.unix_millis(timestamp).alias("timestamp"),
    ]


def log_record_attributes() -> Column:
    """Map a log record's key (empty if null) to its value, or return null if it has no value."""
    attributes = F.create_map(F.coalesce("record_key", F.lit("")), "record_value")
    return F.when(F.col("record_value").isNotNull(), attributes)


def decode_avro_messages(messages: DataFrame, schema: dict) -> DataFrame:
    """Decode each payload, a single headerless binary Avro record, into the ``row`` struct."""
    row_type, read_record, *_ = avro_type(schema)
    decoded_df = apply_with_error_capture(
        messages,
        "decode",
        lambda payload: read_record(io.BytesIO(payload)),
        "payload",
        row_type,
    )
    return decoded_df.withColumnRenamed("result", "row")


def decode_proto_messages(messages: DataFrame, message_type: MessageType) -> DataFrame:
    """Decode each Protobuf payload into the ``row`` struct. Unset fields are null."""
    decoded_df = apply_with_error_capture(
        messages, "decode", message_type.decode, "payload", message_type.schema()
    )
    return decoded_df.withColumnRenamed("result", "row")
