"""Convert log payloads to collector events and search documents."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace import __version__
from millrace.functions import json_text, json_values
from millrace.functions.columns import floor_div
from millrace.functions.times import RFC_3339, parse_instant
from millrace.operators.frames import evaluate_once
from millrace.operators.ordering import add_row_numbers

# The ``_metadata`` fields that the collector uses to route an event.
ROUTING_FIELDS = ("host", "source", "sourcetype", "index")

COMMON_SCHEMA_VERSION = "1.10.0"


def to_log_event(records: DataFrame) -> DataFrame:
    """Replace ``text`` with a JSON collector event: time, routing, ``fields`` and ``event``.

    If the payload has a ``_metadata`` object, it supplies these values and is removed from the
    payload. Otherwise the time comes from an envelope's ``data.timestamp``, falling back to
    ``timestamp``. Non-JSON text is also converted to an event.
    """
    payload = F.col("json")
    metadata = F.col("_overrides")
    overrides = json_values.member(payload, "_metadata")
    has_metadata = json_values.is_object(overrides)
    parsed_df = evaluate_once(
        evaluate_once(records, json=json_values.parse(F.col("text"))),
        _overrides=F.when(has_metadata, overrides),
        _members=F.when(has_metadata, json_text.members(F.col("text"))),
    )

    def get_override(name: str) -> Column:
        return F.nullif(json_values.string(metadata, name), F.lit(""))

    envelope_time = json_values.member(payload, "data", "timestamp")
    is_envelope = (
        envelope_time.isNotNull()
        & json_values.member(payload, "attributes").isNotNull()
    )
    event_time = (
        F.when(metadata.isNotNull(), get_override("time"))
        .when(is_envelope, json_values.string(envelope_time))
        .otherwise(json_values.string(payload, "timestamp"))
    )
    fields = json_text.compact(
        json_text.members(F.col("_members")["_metadata"])["fields"]
    )
    stripped_payload = json_text.object_from_map(
        json_text.without_members(F.col("_members"), ["_metadata"])
    )
    event = json_text.object_from_columns(
        {
            "time": F.unix_millis(parse_instant(F.col("_time"), RFC_3339)).cast(
                "string"
            ),
            **{
                name: F.nullif(json_text.quote(get_override(name)), F.lit("null"))
                for name in ROUTING_FIELDS
            },
            "fields": F.when(
                json_values.is_object(json_values.member(metadata, "fields")), fields
            ),
            "event": json_text.quote(
                F.coalesce(get_override("event"), stripped_payload, "text")
            ),
        }
    )
    timestamped_df = parsed_df.withColumn("_time", F.upper(event_time))
    return timestamped_df.withColumn("text", event).drop(
        "json", "_overrides", "_members", "_time"
    )


def batch_events(
    events: DataFrame, batch_size: int, num_senders: int, id_prefix: str
) -> DataFrame:
    """Assign events to senders round-robin and group them into requests of ``batch_size``.

    Events are numbered in their existing partitions and shuffled by request, so no task has to
    process all of a sender's events, and only a sender's last batch can be partial. Each ``body``
    holds one event per line.
    """
    if batch_size < 1 or num_senders < 1:
        raise ValueError("the batch size and the number of senders must be positive")
    numbered_df = add_row_numbers(events.select("message_id", "text"))
    requests_df = numbered_df.groupBy(
        (F.col("row_no") % num_senders).cast("int").alias("sender"),
        floor_div(F.col("row_no"), num_senders * batch_size).alias("request"),
    ).agg(
        F.sort_array(F.collect_list(F.struct("row_no", "message_id", "text"))).alias(
            "events"
        )
    )
    return requests_df.select(
        F.concat_ws("-", F.lit(id_prefix), "sender", "request").alias("batch_id"),
        "sender",
        F.size("events").alias("batch_size"),
        F.col("events.message_id").alias("message_ids"),
        F.array_join("events.text", "\n").alias("body"),
    )


def log_index_name(dataset: str, namespace: str) -> str:
    return f"logs-{dataset}-{namespace}"


def enrich_log_metadata(
    entries: DataFrame, dataset: str, namespace: str, now: Column
) -> DataFrame:
    """Convert JSON ``text`` to a search document with a timestamp, metadata and ``message``."""
    text, members = F.col("text"), F.col("members")
    nested_time = json_text.member(members["protoPayload"], "timestamp")
    timestamps = [
        F.when(ts.startswith('"'), ts) for ts in (members["timestamp"], nested_time)
    ]
    metadata = {
        "agent": {"type": "millrace", "name": "", "version": __version__, "id": ""},
        "data_stream": {"type": "logs", "dataset": dataset, "namespace": namespace},
        "ecs": {"version": COMMON_SCHEMA_VERSION},
        "service": {"type": dataset},
        "event": {"dataset": dataset},
    }
    added_fields = {
        "@timestamp": F.coalesce(*timestamps, json_text.quote(now)),
        **{
            name: F.lit(json.dumps(value, separators=(",", ":")))
            for name, value in metadata.items()
        },
        "message": json_text.quote(text),
    }
    retained_json = json_text.object_from_map(
        json_text.without_members(members, ["timestamp", *added_fields])
    )
    document = json_text.concat_objects(
        retained_json, json_text.object_from_columns(added_fields)
    )
    parsed_df = evaluate_once(
        entries, members=F.when(F.col("failure").isNull(), json_text.members(text))
    )
    return parsed_df.withColumn("text", document).drop("members", "json")
